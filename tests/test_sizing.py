"""Size-checked broadcasts: within the bound a side is broadcast, beyond it the
join runs as a shuffle join with the same answer."""

import pytest
from pyspark.sql import functions as F

from lampworks.functions.sizing import broadcast_if_small, frozen_side, spread
from lampworks.operators import marts, registry, seasons
from lampworks.plans import dataset, leaderboard
from lampworks.sources.tables import read_table


def _join_plan(big, small):
    out = big.join(small, "k", "inner")
    rows = sorted(map(tuple, out.collect()))
    return rows, out._jdf.queryExecution().executedPlan().toString()


def test_bound_decides_the_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 2000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
        small = spark.range(0, 50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
        within, plan_within = _join_plan(big, frozen_side(small, max_rows=50))
        beyond, plan_beyond = _join_plan(big, frozen_side(small, max_rows=49))
        assert within == beyond and len(within) == 2000
        assert "BroadcastHashJoin" in plan_within
        assert "BroadcastHashJoin" not in plan_beyond
        _, plan_small = _join_plan(big, broadcast_if_small(small, max_rows=50))
        _, plan_large = _join_plan(big, broadcast_if_small(small, max_rows=10))
        assert "BroadcastHashJoin" in plan_small and "BroadcastHashJoin" not in plan_large
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tables_that_grow_with_the_items_are_not_broadcast(spark):
    values = registry.registry_values(spark.createDataFrame(
        [(0, "h1", "bms", "1"), (1, "h2", "bms", "1")], "seq long, item_hash string, item_type string, item_id string"))
    listings = spark.createDataFrame([("h1", None, None, "a"), ("h3", "bms", "2", "b"), ("h4", "bms", "3", "c")],
                                     "item_hash string, item_type string, item_id string, title string")
    answers = spark.createDataFrame([("h3", "bms", "9", "found")],
                                    "item_hash string, item_type string, item_id string, status string")
    voted = spark.createDataFrame([("bms", "2", 700)], "item_type string, item_id string, num_notes long")
    refreshed, misses = registry.refresh_registry(values, listings, answers)
    for df, want in [
        (registry.resolve_catalog(listings, values).select("title", "item_id", "item_hash"),
         {("a", "1", "h2"), ("b", "2", "h3"), ("c", "3", "h4")}),
        (refreshed.select("item_hash", "item_id"), {("h1", "1"), ("h2", "1"), ("h3", "9")}),
        (misses, {("h4",)}),
        (marts.attach_note_counts(listings, voted, how="inner").select("title", "num_notes"), {("b", 700)}),
    ]:
        assert set(map(tuple, df.collect())) == want
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_tasks_follow_the_rows_of_a_large_grouping(spark):
    rows = spark.range(1000).selectExpr("id % 700 AS a", "id AS b")
    assert spread(rows, ["a"], rows=20).rdd.getNumPartitions() == max(50, spark.sparkContext.defaultParallelism)
    assert spread(rows.limit(0), ["a"]).count() == 0


def _merged_season(spark, data_dir):
    return seasons.merge_season(leaderboard.best_record_per_player_item(spark, data_dir),
                                read_table(spark, data_dir, "season_records"))


@pytest.mark.parametrize("query", [
    _merged_season,
    leaderboard.best_record_per_player_item,
    leaderboard.repeated_row_audit,
    leaderboard.player_lamp_summary,
    dataset.player_catalog_progress,
    leaderboard.item_leaderboard_top10,
])
def test_records_are_dealt_out_before_they_are_grouped(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("query", [leaderboard.player_lamp_summary, dataset.player_catalog_progress])
def test_records_are_summed_per_player_where_they_were_grouped(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
