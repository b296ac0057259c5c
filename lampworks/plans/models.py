"""Model jobs: item difficulty rating and level estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.functions.clears import PASS_CLEAR
from lampworks.operators import rankings, rating
from lampworks.plans.build import LeaderboardBuild
from lampworks.sources.tables import read_table

KEY = ["item_type", "item_id"]


def season_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each player passed each item they played in the season."""
    best = read_table(spark, data_dir, "season_records").groupBy(*KEY, "player_id").agg(F.max("clear").alias("clear"))
    return rating.pass_outcomes(best)


def _ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Items with their difficulty and players with their skill, in points."""
    items, players = rating.fit_rasch(season_outcomes(spark, data_dir))
    return (items.withColumn("difficulty", F.col("difficulty") * rating.POINTS),
            players.withColumn("skill", F.col("skill") * rating.POINTS))


def item_difficulty_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty per item of the season from its players' pass and fail
    outcomes (a Rasch model fitted jointly with a skill per player), in points:
    400 more make the odds of a pass ten times worse."""
    return _ratings(spark, data_dir)[0]


def player_skill_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill per player of the season from the same fitted model, in the same points."""
    return _ratings(spark, data_dir)[1]


def recommend_next_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each rated player, the listed items not yet passed that they would likeliest pass next."""
    items, players = _ratings(spark, data_dir)
    build = LeaderboardBuild(spark, data_dir)
    # A player's best clear is a pass exactly where any of their rows is one.
    best = rankings.best_records(build.conformed.where(F.col("clear") >= PASS_CLEAR))
    passed = best.select(*KEY, "player_id")
    return rating.recommend_next(players, items.join(build.listed_keys, KEY, "left_semi"), passed, n)


def level_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed level numbers for listings whose level carries no number,
    from a model fitted on the listings that do."""
    build = LeaderboardBuild(spark, data_dir)
    features = rating.item_clear_features(rankings.best_records(build.conformed)).checkpoint(eager=True)
    levels = build.levels
    model = rating.fit_level_model(levels, features)
    unlabelled = levels.where(rating.level_number().isNull())
    return rating.predict_levels(model, unlabelled, features).select(
        *KEY, "catalog_name", "level", F.col("predicted_level").cast("double"))
