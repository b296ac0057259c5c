"""Item difficulty and player skill from pass/fail outcomes, and a level model.

Difficulty rating: a Rasch (one-parameter logistic) model,
``P(pass) = sigmoid(skill[player] - difficulty[item])``, with an L2 prior that
keeps items everybody passes (or nobody does) finite.  Items and players take
turns: each turn joins the outcome pairs with the current parameters and sums
them per item or player, so it scales with the number of pairs.

Level model: a linear regression (Spark ML) from an item's clear-status mix
to the number in its catalog level, with one offset per catalog, used to
propose levels for listings that carry none.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampworks.functions.clears import PASS_CLEAR
from lampworks.functions.positions import with_position
from lampworks.functions.sizing import ITEM_TABLE_ROWS, broadcast_if_small, frozen_side
from lampworks.session import checkpoint_root, scratch_path

KEY = ["item_type", "item_id"]
BUCKET_PAIRS = 4_000_000  # most pairs in one bucket of a large rating
RATED_ITEMS = 4_000_000  # items that a round broadcasts, each as two or three numbers: about 100 MB


def bucket_count(pairs: int, cores: int) -> int:
    """Buckets for ``pairs``: a multiple of ``cores``, so that no core waits while others work on the last few."""
    return cores * max(1, -(-pairs // (cores * BUCKET_PAIRS)))


def pass_outcomes(best: DataFrame, min_clear: int = PASS_CLEAR) -> DataFrame:
    """(item, player, passed 0/1) from best records with a clear status."""
    return best.where(F.col("clear").isNotNull()).select(
        *KEY, "player_id", (F.col("clear") >= min_clear).cast("double").alias("passed"))


def _sigmoid(x):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def fit_rasch(outcomes: DataFrame, prior: float = 0.1, tolerance: float = 1e-3,
              max_rounds: int = 200) -> tuple[DataFrame, DataFrame]:
    """Fit the model; returns ``(items, players)``.

    items: item_type, item_id, difficulty, players, pass_rate
    players: player_id, skill, items

    A round updates the items and then the players from the new difficulties,
    one Newton step each.  Only differences of skill and difficulty matter, so
    the difficulties are kept at mean 0.  Rounds end when no estimate moves by
    more than ``tolerance``; if ``max_rounds`` do not get there the fit raises.
    """
    spark = outcomes.sparkSession
    checkpoint_root(spark)
    folder = scratch_path(spark, "rating")

    def frozen(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # The pairs are read twice a round: they are written once, in buckets by player like the
    # players' skills, so that no round derives or shuffles them again.
    rated = outcomes.where("item_type IS NOT NULL AND item_id IS NOT NULL AND player_id IS NOT NULL").checkpoint(eager=True)
    buckets = bucket_count(rated.count(), spark.sparkContext.defaultParallelism)
    # In the rounds an item is a number, which is looked up and grouped by much faster than two texts.
    numbers = frozen(with_position(rated.select(*KEY).distinct(), KEY, "item"), "numbers")
    few_items = numbers.count() <= RATED_ITEMS

    def beside(per_item: DataFrame) -> DataFrame:
        return F.broadcast(per_item) if few_items else per_item

    def by_player(df: DataFrame, name: str, dealt: bool = False) -> DataFrame:
        """``df`` in buckets by player; ``dealt`` if it was grouped from such buckets and its rows still lie in them."""
        table = f"{os.path.basename(folder)}_{name}".replace("-", "_")
        ((df if dealt else df.repartition(buckets, "player_id")).write.bucketBy(buckets, "player_id").sortBy("player_id")
         .option("path", f"{folder}/{name}").saveAsTable(table))
        written = spark.read.table(table)
        written.schema  # resolved before the name goes; the files stay
        spark.sql(f"DROP TABLE {table}")
        return written

    outcomes = by_player(rated.join(broadcast_if_small(numbers, ITEM_TABLE_ROWS), KEY)
                         .select("item", "player_id", "passed"), "outcomes")
    if outcomes.isEmpty():
        items = frozen(outcomes.select("item", F.lit(0.0).alias("difficulty")), "items")
        players = by_player(outcomes.select("player_id", F.lit(0.0).alias("skill")), "players")
        max_rounds = 0
    else:
        items = frozen(numbers.select("item", F.lit(0.0).alias("difficulty")), "items-0")
        players = by_player(outcomes.select("player_id").distinct().withColumn("skill", F.lit(0.0)), "players-0")
    passed = _sigmoid(F.col("skill") - F.col("difficulty"))
    slope, curve = F.sum(F.col("passed") - passed), F.sum(passed * (1 - passed))
    mean_skill, moved = 0.0, None
    for turn in range(1, max_rounds + 1):
        # Items are few next to pairs; broadcasting them (behind a row bound)
        # keeps a hot item's pairs where they are instead of in one task.
        scored = outcomes.join(players.hint("shuffle_hash"), "player_id").join(beside(items), "item")
        step = (-slope - prior * F.first("difficulty")) / (curve + prior)
        new_items = frozen(scored.groupBy("item").agg(
            F.first("difficulty").alias("before"), (F.first("difficulty") + _clamped(step)).alias("difficulty")),
            f"items-{turn}")
        shift = new_items.agg(F.avg("difficulty")).first()[0]
        items = new_items.select("item", (F.col("difficulty") - shift).alias("difficulty"), "before")

        scored = (outcomes.join(players.withColumn("skill", F.col("skill") - shift).hint("shuffle_hash"), "player_id")
                  .join(beside(items.drop("before")), "item"))
        step = (slope - prior * (F.first("skill") - (mean_skill - shift))) / (curve + prior)
        players = by_player(scored.groupBy("player_id").agg(
            (F.first("skill") + shift).alias("before"), (F.first("skill") + _clamped(step)).alias("skill")),
            f"players-{turn}", dealt=few_items)
        item_move = items.agg(F.max(F.abs(F.col("difficulty") - F.col("before")))).first()[0]
        player_move, mean_skill = players.agg(
            F.max(F.abs(F.col("skill") - F.col("before"))), F.avg("skill")).first()
        items, players = items.drop("before"), players.drop("before")
        moved = max(item_move, player_move)
        if moved <= tolerance:
            break
    else:
        if max_rounds:
            raise RuntimeError(f"the rating still moves by {moved} after {max_rounds} rounds")

    item_stats = outcomes.groupBy("item").agg(F.count(F.lit(1)).cast("long").alias("players"),
                                              F.avg("passed").alias("pass_rate"))
    player_stats = outcomes.groupBy("player_id").agg(F.count(F.lit(1)).cast("long").alias("items"))
    return (numbers.join(items, "item").join(item_stats, "item").drop("item"),
            players.join(player_stats, "player_id"))


def _clamped(step, most: float = 2.0):
    return F.greatest(F.lit(-most), F.least(F.lit(most), step))


# ---------------------------------------------------------------- recommendations

# On the published scale 400 points make odds of ten to one.
POINTS = 400 / math.log(10)


def pass_chance(skill: str = "skill", difficulty: str = "difficulty"):
    """Chance of a pass from a skill and a difficulty in points."""
    return _sigmoid((F.col(skill) - F.col(difficulty)) / POINTS)


def recommend_next(skills: DataFrame, difficulties: DataFrame, passed: DataFrame, n: int = 10) -> DataFrame:
    """Per player with a skill, the ``n`` items not yet passed that a pass is likeliest on.

    The likeliest items are the easiest for every player, so items are numbered
    by difficulty once (ties by type and id) and a player's list is the first
    ``n`` numbers missing among those passed.  Only a player's passes are
    sorted; players never meet all items.  ``passed`` has distinct pairs.
    """
    ranked = with_position(difficulties.select(*KEY, "difficulty"), ["difficulty", *KEY], "_place")
    ranked = frozen_side(ranked)
    # The row behind a player's last place carries the skill, so that the lists needn't meet the skills again.
    end = skills.select("player_id", F.lit(ranked.count() + 1).cast("long").alias("_place"), "skill")
    places = passed.join(ranked, KEY).select("player_id", "_place").unionByName(end, allowMissingColumns=True)
    order = Window.partitionBy("player_id").orderBy("_place")
    before = F.lag("_place", 1, 0).over(order)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = places.select("player_id", "_place", before.alias("_before"), F.max("skill").over(whole).alias("skill"),
                         (before - F.row_number().over(order) + 1).alias("_listed"))
    room = F.least(F.col("_place") - F.col("_before") - 1, n - F.col("_listed"))
    open_places = gaps.where((room > 0) & F.col("skill").isNotNull()).select(
        "player_id", "skill", "_listed",
        F.posexplode(F.sequence(F.col("_before") + 1, F.col("_before") + room)).alias("_i", "_place"))
    return (open_places.join(ranked, "_place")
            .select("player_id", (F.col("_listed") + F.col("_i") + 1).cast("int").alias("rank"), *KEY,
                    pass_chance().alias("pass_chance")))


# ---------------------------------------------------------------- level model

LEVEL_NUMBER = r"(-?\d+(?:\.\d+)?)"
FEATURES = ["failed_share", "easy_share", "normal_share", "hard_share", "full_combo_share",
            "log_players"]


def item_clear_features(best: DataFrame) -> DataFrame:
    """Per item: the share of players at each best clear status and log(1 + players)."""
    c = F.col("clear")
    n = F.count(F.lit(1))
    aggs = [(F.count(F.when(c == k, 1)) / n).alias(name)
            for k, name in enumerate(FEATURES[:5], start=1)]
    return best.where(c.isNotNull()).groupBy(*KEY).agg(
        *aggs, F.log1p(n.cast("double")).alias("log_players"))


def level_number(level: str = "level"):
    """The number inside a level text such as '★12' or '▼0-'; null if none."""
    text = F.regexp_extract(F.col(level), LEVEL_NUMBER, 1)
    return F.when(text != "", text).try_cast("double")


def fit_level_model(levels: DataFrame, features: DataFrame, reg_param: float = 0.01):
    """Fit level number ~ clear mix + catalog offset on listings that have a
    number; returns the fitted Spark ML pipeline model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    labelled = (levels.select(*KEY, "catalog_name", level_number().alias("label"))
                .where(F.col("label").isNotNull()).join(features, KEY))
    stages = [
        StringIndexer(inputCol="catalog_name", outputCol="_cat_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_cat_ix"], outputCols=["_cat_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["_cat_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict_levels(model, levels: DataFrame, features: DataFrame) -> DataFrame:
    """Predicted level number for every listing with clear features."""
    rows = levels.select(*KEY, "catalog_name", "level").join(features, KEY)
    return model.transform(rows).select(*KEY, "catalog_name", "level",
                                        level_number().alias("level_number"),
                                        F.col("prediction").alias("predicted_level"))
