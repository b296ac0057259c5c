"""Leaderboard jobs over the landed rows of both fetch routes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.functions.clears import PASS_CLEAR
from lampworks.operators import activity, rankings, stats
from lampworks.operators.similar_sets import similar_pairs
from lampworks.session import scratch_path
from lampworks.sources.files import read_written, write_table
from lampworks.sources.tables import LandedTables

KEY = ["item_type", "item_id"]


def _conformed(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    t = LandedTables(spark, data_dir)
    return rankings.conform_rankings(t.ranking_rows, t.ranking_detail_rows, keep=keep)


def _best(spark, data_dir) -> DataFrame:
    return rankings.best_records(_conformed(spark, data_dir))


def _best_rates(spark, data_dir) -> DataFrame:
    conformed = _conformed(spark, data_dir)
    return rankings.best_score_rates(rankings.best_records(conformed),
                                     rankings.consensus_note_counts(conformed))


def conform_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fetch routes in one record layout."""
    return _conformed(spark, data_dir)


def consensus_note_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voted note count per item."""
    return rankings.consensus_note_counts(_conformed(spark, data_dir))


def consensus_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voted name per player."""
    return rankings.consensus_player_names(_conformed(spark, data_dir))


def consensus_ties_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every most-frequent note count per item."""
    return rankings.consensus_ties_all(_conformed(spark, data_dir))


def note_count_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose rows disagree on the note count."""
    return rankings.note_count_conflicts(_conformed(spark, data_dir))


def name_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players seen under several names."""
    return rankings.name_change_history(_conformed(spark, data_dir, keep=["landed_at"]))


def best_record_per_player_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's best clear, score and misses per item."""
    return _best(spark, data_dir)


def item_clear_lamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per item and best clear status."""
    return rankings.item_clear_lamps(_best(spark, data_dir))


def player_lamp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per player at each best clear status."""
    return rankings.player_lamp_summary(rankings.best_records(_conformed(spark, data_dir), ["player_id"]))


def item_leaderboard_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten players per item."""
    return rankings.leaderboard_top(_best(spark, data_dir), 10)


def latest_collection_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each item's latest collection day."""
    return rankings.latest_collection_records(_conformed(spark, data_dir, keep=["landed_at"]))


def record_score_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rate of every row against the voted note count."""
    conformed = _conformed(spark, data_dir)
    return rankings.record_score_rates(conformed, rankings.consensus_note_counts(conformed))


def item_score_rate_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, min and max of best score rates per item."""
    return stats.exact_median(_best_rates(spark, data_dir))


def approx_score_rate_quantiles(spark: SparkSession, data_dir: str, min_players: int = 100) -> DataFrame:
    """Approximate quartiles of best score rates for items with many players."""
    return stats.approx_quartiles(_best_rates(spark, data_dir), min_players)


def collection_freshness(spark: SparkSession, data_dir: str, as_of: str = "2021-01-01 00:00:00",
                         max_age_days: int = 180) -> DataFrame:
    """Last landing, collection days, age and staleness per item."""
    t = LandedTables(spark, data_dir)
    return rankings.collection_freshness(t.ranking_rows, t.ranking_detail_rows, as_of, max_age_days)


def daily_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and items landed per route and day."""
    t = LandedTables(spark, data_dir)
    return rankings.daily_landing_volume(t.ranking_rows, t.ranking_detail_rows)


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-row and re-collection counts per route."""
    t = LandedTables(spark, data_dir)
    return rankings.repeated_row_audit(t.ranking_rows, rankings.ROUTE_HASH).unionByName(
        rankings.repeated_row_audit(t.ranking_detail_rows, rankings.ROUTE_DETAIL))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: item and page from the path, rows, mismatches."""
    t = LandedTables(spark, data_dir)
    return rankings.landing_file_audit(t.ranking_rows, t.ranking_detail_rows)


def similar_players(spark: SparkSession, data_dir: str, min_passed: int = 20, min_similarity: float = 0.4) -> DataFrame:
    """Pairs of players who passed largely the same items.

    ``shared`` counts the items both passed, ``similarity`` divides it by the
    items either passed.  Players with fewer than ``min_passed`` take no part.
    """
    passed = _best(spark, data_dir).where(F.col("clear") >= PASS_CLEAR).select("player_id", "item_type", "item_id")
    pairs = similar_pairs(passed, "player_id", ["item_type", "item_id"], min_passed, min_similarity)
    return pairs.withColumnsRenamed({"a": "player_a", "b": "player_b"})


def monthly_activity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Plays, pass share and estimated players per month, by item type and over all types (null).

    The daily summaries behind it are written as the table ``daily`` under
    ``output_dir``; ``operators.activity.activity_of`` merges any range of them.
    """
    daily = os.path.join(output_dir or scratch_path(spark, "activity"), "daily")
    write_table(activity.daily_activity(_conformed(spark, data_dir, keep=["landed_at"])), daily)
    month = F.trunc("day", "month").alias("month")
    return activity.activity_of(read_written(spark, daily).select("*", month), "month")
