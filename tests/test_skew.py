"""A hot item holding over a third of all leaderboard rows changes no answer,
and the big table meets the listed items without being shuffled."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from lampworks.functions import sizing
from lampworks.operators import marts, rankings, runs
from lampworks.plans import build, dataset
from lampworks.sources.tables import LandedTables, table_path

SKEW_SENSITIVE = ["consensus_note_counts", "best_record_per_player_item", "item_leaderboard_top10",
                  "item_score_rate_median", "publish_record_table", "publish_grade_table",
                  "item_play_stats", "item_pass_rate_by_grade", "latest_collection_records", "record_score_rates", "item_clear_lamps",
                  "collection_runs"]


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    dst = str(tmp_path_factory.mktemp("skewed"))
    t = LandedTables(spark, src)
    for name in ("catalog_sources", "catalog_listings", "hash_registry", "hash_lookups",
                 "ranking_detail_rows", "source_index", "wide_listings"):
        getattr(t, name).write.parquet(table_path(dst, name))
    rows = t.ranking_rows
    hot = rows.groupBy("item_type", "item_id").count().orderBy(F.desc("count")).first()
    hot_rows = rows.where((F.col("item_type") == hot.item_type) & (F.col("item_id") == hot.item_id))
    # Extra pages of the hot item from made-up players, so it holds over a third of all rows.
    copies = [hot_rows.withColumn("player_id", F.col("player_id") + (k + 1) * 1_000_000)
              for k in range(int(rows.count() / max(1, hot_rows.count())) + 1)]
    out = rows
    for c in copies:
        out = out.unionByName(c)
    out.write.parquet(table_path(dst, "ranking_rows"))
    total = spark.read.parquet(table_path(dst, "ranking_rows")).count()
    assert spark.read.parquet(table_path(dst, "ranking_rows")).where(
        (F.col("item_type") == hot.item_type) & (F.col("item_id") == hot.item_id)).count() > total / 3
    return dst


@pytest.fixture(params=["broadcast", "shuffle"])
def side(request, monkeypatch):
    """Per-item tables within their broadcast bound, or beyond it."""
    if request.param == "shuffle":
        real = sizing.frozen_side
        for module in (build, dataset, marts, rankings, runs):
            if hasattr(module, "frozen_side"):
                monkeypatch.setattr(module, "frozen_side", lambda df, max_rows=0: real(df, 0))


def test_listed_rows_join_without_shuffling_the_big_table(spark, skewed):
    from lampworks.plans.build import LeaderboardBuild
    records = LeaderboardBuild(spark, skewed).records
    records.collect()
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
