"""Item, level and grade tables, and summaries that join rows to catalogs.

Catalog-side tables (levels, items, ladder levels) are reduced to one row
per item, or per (item, catalog), before they meet the leaderboard rows, and
the leaderboard side is aggregated per item before a join wherever the
output grain allows it, so the large table is never multiplied by catalogs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampworks.functions.clears import PASS_CLEAR
from lampworks.functions.sizing import frozen_side, shuffled_side

KEY = ["item_type", "item_id"]


def build_levels(resolved: DataFrame) -> DataFrame:
    """The level table: type, id, catalog and level of each resolved listing."""
    return resolved.select(*KEY, "catalog_name", "level")


def build_items(resolved: DataFrame) -> DataFrame:
    """One survivor listing per resolved item: a row with a hash if any, then
    the earliest in manifest and file order; hash and title come from it."""
    keyed = resolved.where(F.col("item_type").isNotNull() & F.col("item_id").isNotNull())
    pick = F.min_by(F.struct("item_hash", "title"),
                    F.struct(F.col("item_hash").isNull(), F.col("source_pos"), F.col("listing_pos")))
    return keyed.groupBy(*KEY).agg(pick.alias("_s")).select(*KEY, "_s.item_hash", "_s.title")


def attach_note_counts(items: DataFrame, voted: DataFrame, how: str = "left") -> DataFrame:
    """Items with their voted note count (``how='inner'`` keeps only items
    that have landed rows)."""
    return items.join(shuffled_side(voted.select(*KEY, "num_notes")), KEY, how) \
        .select(*KEY, "item_hash", "title", "num_notes")


def build_records(landed: DataFrame) -> DataFrame:
    """The record table: the seven fact columns of every landed row."""
    return landed.select(*KEY, "player_id", "clear", "pg", "gr", "minbp")


# ---------------------------------------------------------------- ladders

def ladder_catalogs(sources: DataFrame) -> DataFrame:
    """Names of catalogs whose loaded (last) manifest line is a ladder."""
    from lampworks.operators.catalog import last_manifest_lines
    return last_manifest_lines(sources).where(F.col("is_ladder")).select("catalog_name")


def ladder_levels(levels: DataFrame) -> DataFrame:
    """Per (item, ladder): the highest integer grade and any level text that
    is not an integer (kept so that a pass on it can fail the job)."""
    grade = F.col("level").try_cast("int")
    return levels.groupBy(*KEY, F.col("catalog_name").alias("ladder_name")).agg(
        F.max(grade).alias("_grade"),
        F.max(F.when(grade.isNull(), F.coalesce(F.col("level"), F.lit("<null>")))).alias("_bad"))


def _checked_grade():
    """A ladder item's grade; one whose level is not an integer fails the job."""
    return F.when(F.col("_bad").isNotNull(),
                  F.raise_error(F.concat(F.lit("ladder level is not an integer: "), F.col("_bad")))
                  ).otherwise(F.col("_grade"))


def ladder_grades(records: DataFrame, ladders: DataFrame, min_clear: int = PASS_CLEAR) -> DataFrame:
    """Per (player, ladder): the highest grade among passed ladder items.

    Only rows with ``clear >= min_clear`` pass; lower grades need not be
    passed.  A passed item whose ladder level is not an integer fails the job.
    """
    passes = records.where(F.col("clear") >= min_clear).select(*KEY, "player_id")
    return passes.join(ladders, KEY, "inner").groupBy("player_id", "ladder_name").agg(
        F.max(_checked_grade()).cast("int").alias("grade"))


def grade_promotions(records: DataFrame, ladders: DataFrame, since: str,
                     min_clear: int = PASS_CLEAR) -> DataFrame:
    """Players whose grade on a ladder is new or higher through rows landed at ``since`` or later.

    Both grades come from one pass over the records, which need ``landed_at``.
    """
    passes = records.where(F.col("clear") >= min_clear).select(*KEY, "player_id", "landed_at")
    earlier = F.col("landed_at") < F.lit(since).cast("timestamp_ntz")
    return passes.join(ladders, KEY, "inner").groupBy("player_id", "ladder_name").agg(
        F.max(F.when(earlier, _checked_grade())).cast("int").alias("grade_before"),
        F.max(_checked_grade()).cast("int").alias("grade_now"),
    ).where(F.col("grade_before").isNull() | (F.col("grade_before") < F.col("grade_now")))


def pass_rate_by_grade(best: DataFrame, grades: DataFrame) -> DataFrame:
    """Per (ladder, grade, item): players of that grade with a result, and how many passed.

    ``best`` has one row per player and item.  A player with grades on several
    ladders counts on each, one without a grade nowhere.
    """
    results = best.where(F.col("clear").isNotNull()).select(*KEY, "player_id", "clear")
    passes = F.count(F.when(F.col("clear") >= PASS_CLEAR, 1))
    return results.join(grades, "player_id").groupBy("ladder_name", "grade", *KEY).agg(
        F.count(F.lit(1)).alias("players"), passes.alias("passes"),
        (passes / F.count(F.lit(1))).alias("pass_share"))


def grade_distribution(grades: DataFrame) -> DataFrame:
    """Players per (ladder, grade) and their share of the ladder's players."""
    counted = grades.groupBy("ladder_name", "grade").agg(F.count(F.lit(1)).alias("players"))
    total = F.sum("players").over(Window.partitionBy("ladder_name"))
    return counted.select("ladder_name", "grade", "players",
                          (F.col("players") / total).cast("double").alias("share"))


# ---------------------------------------------------------------- collection work

def plan_collection(items: DataFrame, landed: DataFrame) -> DataFrame:
    """Items with no landed rows yet, with the route to fetch each by: by hash
    when the survivor has one, else by id (parameter bmsid or courseid)."""
    todo = items.join(landed, KEY, "left_anti")
    by_hash = F.col("item_hash").isNotNull()
    return todo.select(
        *KEY,
        F.when(by_hash, "hash").otherwise("id").alias("route"),
        F.when(~by_hash, F.concat(F.col("item_type"), F.lit("id"))).alias("param"),
        F.when(by_hash, F.col("item_hash")).otherwise(F.col("item_id")).alias("value"))


def unplayed_items(items: DataFrame, landed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Items listed in catalogs but without landed rows, with how many
    catalogs list them."""
    catalogs = resolved.where(F.col("item_type").isNotNull() & F.col("item_id").isNotNull()) \
        .groupBy(*KEY).agg(F.countDistinct("catalog_name").cast("long").alias("n_catalogs"))
    return items.join(landed, KEY, "left_anti").join(catalogs, KEY, "left") \
        .select(*KEY, "title", F.coalesce("n_catalogs", F.lit(0)).cast("long").alias("n_catalogs"))


# ---------------------------------------------------------------- catalogs x players

def player_catalog_progress(levels: DataFrame, best: DataFrame) -> DataFrame:
    """Per (player, catalog, level): listed items played and passed."""
    lv = frozen_side(levels.select(*KEY, "catalog_name", "level").distinct())
    return best.join(lv, KEY, "inner").groupBy("player_id", "catalog_name", "level").agg(
        F.count(F.lit(1)).cast("long").alias("played"),
        F.count(F.when(F.col("clear") >= PASS_CLEAR, 1)).cast("long").alias("passed"))


def level_pass_rates(levels: DataFrame, best: DataFrame) -> DataFrame:
    """Per (catalog, level): items with records, player-item pairs and the
    share of pairs that passed.  Pairs are counted per item first, so only a
    per-item table meets the catalog levels."""
    per_item = best.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count(F.when(F.col("clear") >= PASS_CLEAR, 1)).alias("_passed"))
    lv = levels.select(*KEY, "catalog_name", "level").distinct()
    return per_item.join(lv, KEY, "inner").groupBy("catalog_name", "level").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("_pairs").cast("long").alias("pairs"),
        F.sum("_passed").alias("_passed"),
    ).select("catalog_name", "level", "items", "pairs",
             (F.col("_passed") / F.col("pairs")).cast("double").alias("pass_rate"))


def catalog_overlap(levels: DataFrame) -> DataFrame:
    """For each pair of catalogs (a < b) sharing items: shared items and the
    Jaccard index.

    Items are grouped by the exact set of catalogs listing them; pairs are
    expanded once per distinct set with its item count, never per item.
    """
    pairs = levels.select(*KEY, "catalog_name").distinct()
    sizes = pairs.groupBy("catalog_name").agg(F.count(F.lit(1)).alias("n"))
    combos = (pairs.groupBy(*KEY).agg(F.sort_array(F.collect_set("catalog_name")).alias("cats"))
              .where(F.size("cats") >= 2)
              .groupBy("cats").agg(F.count(F.lit(1)).alias("items")))
    expanded = (combos.select("items", F.explode("cats").alias("catalog_a"), "cats")
                .select("items", "catalog_a", F.explode("cats").alias("catalog_b"))
                .where(F.col("catalog_a") < F.col("catalog_b")))
    shared = expanded.groupBy("catalog_a", "catalog_b").agg(F.sum("items").cast("long").alias("shared"))
    a = sizes.select(F.col("catalog_name").alias("catalog_a"), F.col("n").alias("_na"))
    b = sizes.select(F.col("catalog_name").alias("catalog_b"), F.col("n").alias("_nb"))
    return shared.join(a, "catalog_a").join(b, "catalog_b").select(
        "catalog_a", "catalog_b", "shared",
        (F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).cast("double").alias("jaccard"))


def approx_players_per_catalog(levels: DataFrame, records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per catalog: estimated distinct players with a record of its items
    (HyperLogLog sketches, about 1% error at lg_config_k=14) and exact records.

    A sketch is built per item, and only these per-item sketches are joined to
    the catalogs and merged, so no player id crosses the join.
    """
    per_item = records.groupBy(*KEY).agg(
        F.hll_sketch_agg("player_id", lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("_records"))
    cats = levels.select(*KEY, "catalog_name").distinct()
    return per_item.join(cats, KEY, "inner").groupBy("catalog_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("long").alias("players_est"),
        F.sum("_records").cast("long").alias("records"))


# ---------------------------------------------------------------- coverage and activity

def resolution_summary(kept: DataFrame, values: DataFrame) -> DataFrame:
    """Per catalog: kept listings, those with a hash, those whose hash the
    registry knows, those resolved to a type and id, and the rejects."""
    from lampworks.operators.registry import resolve_ids
    reg = values.select("item_hash", F.lit(True).alias("_registered"))
    keyed = kept.where(F.col("item_hash").isNotNull()).join(reg, "item_hash", "left")
    keyless = kept.where(F.col("item_hash").isNull()).withColumn("_registered", F.lit(None).cast("boolean"))
    resolved = resolve_ids(keyed.unionByName(keyless), values)
    ok = F.col("item_type").isNotNull() & F.col("item_id").isNotNull()
    return resolved.groupBy("catalog_name").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count("item_hash").cast("long").alias("with_hash"),
        F.count("_registered").cast("long").alias("registered"),
        F.count(F.when(ok, 1)).cast("long").alias("resolved"),
        F.count(F.when(~ok, 1)).cast("long").alias("rejected"),
    ).withColumn("resolved_share", (F.col("resolved") / F.col("listings")).cast("double"))


def player_activity(conformed: DataFrame) -> DataFrame:
    """Per player: landed rows, distinct items, passing rows, and the first
    and last landing.  Needs ``landed_at``; rows are pre-counted per
    (player, item) so the per-player step sees one row per item."""
    per_item = conformed.groupBy("player_id", "item_type", "item_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("clear") >= PASS_CLEAR, 1)).alias("_p"),
        F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))
    return per_item.groupBy("player_id").agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("items"),
        F.sum("_p").cast("long").alias("passes"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"))
