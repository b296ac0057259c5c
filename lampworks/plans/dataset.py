"""Whole-job tables and the reports that join landed rows to catalogs.

The publish jobs write their table (and the refreshed registry snapshot it
depends on) under ``output_dir``, a new folder in the shared checkpoint
folder unless given, and return the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks import schemas
from lampworks.functions.sizing import frozen_side
from lampworks.operators import conversion, marts, rankings
from lampworks.plans.build import LeaderboardBuild
from lampworks.sources.published import read_published, write_published

KEY = ["item_type", "item_id"]


def build_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  fmt: str = "parquet", registry_document: bool = False,
                  sort_export: bool = False) -> DataFrame:
    """The whole aggregation: writes the level, item, player, record and grade
    tables, the refreshed registry, its misses and the listing rejects, and
    returns one row per written table with its path and row count.

    ``fmt='csv'`` writes the tables as CSV with headers; ``registry_document``
    also writes the refreshed registry as one JSON object (for small
    registries shared as a file); ``sort_export`` writes the level, item and
    record tables in (item_type, item_id) text order.
    """
    build = LeaderboardBuild(spark, data_dir, output_dir, fmt, sort_export)
    tables = build.publish_all()
    if registry_document:
        build.publish_registry_document(tables["registry"])
    rows = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(build._path(name)).alias("path"), "rows")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def publish_level_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Level table of every resolvable listing, after a registry refresh."""
    return LeaderboardBuild(spark, data_dir, output_dir).publish_levels()


def _published(spark, data_dir, output_dir, name, schema) -> DataFrame:
    build = LeaderboardBuild(spark, data_dir, output_dir)
    build.publish_levels()
    return build._publish(getattr(build, name), name if name != "item_table" else "item", schema)


def publish_item_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Item table: survivor listing per item with its voted note count."""
    return _published(spark, data_dir, output_dir, "item_table", schemas.ITEM)


def publish_player_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Player table: voted name per player seen on pages of listed items."""
    return _published(spark, data_dir, output_dir, "players", schemas.PLAYER)


def publish_record_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Record table: every landed row of a listed item."""
    return _published(spark, data_dir, output_dir, "records", schemas.RECORD)


def publish_grade_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Grade table: highest passed grade per player and ladder."""
    return _published(spark, data_dir, output_dir, "grades", schemas.GRADE)


def publish_csv_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole aggregation with its five tables also written as CSV files
    under their published names, in ``csv`` beside the other tables; returns
    the rows of those files as read back."""
    build = LeaderboardBuild(spark, data_dir, output_dir)
    write_published(build.publish_all(), build._path("csv"))
    return read_published(spark, build._path("csv"))


# ---------------------------------------------------------------- items

def _plain(spark, data_dir) -> LeaderboardBuild:
    """A build resolved with the landed registry as is (no refresh)."""
    return LeaderboardBuild(spark, data_dir, landed_registry=True)


def build_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivor listing per resolved item."""
    return _plain(spark, data_dir).items


def attach_note_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survivor item with its voted note count (null if none landed)."""
    build = _plain(spark, data_dir)
    return marts.attach_note_counts(build.items, rankings.consensus_note_counts(build.conformed), "left")


def unplayed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed items without landed rows, with how many catalogs list them."""
    build = _plain(spark, data_dir)
    return marts.unplayed_items(build.items, build.landed_keys, build.resolved_full)


def plan_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items without landed pages and the route to fetch each by."""
    build = LeaderboardBuild(spark, data_dir)
    return marts.plan_collection(build.items, build.landed_keys)


def ladder_grade(spark: SparkSession, data_dir: str, ladder: str = "SP Ladder 2018",
                 min_clear: int = 3) -> DataFrame:
    """Highest passed grade per player on one named ladder."""
    build = _plain(spark, data_dir)
    levels = build.resolved_full.where(F.col("catalog_name") == ladder)
    return marts.ladder_grades(build.conformed, frozen_side(marts.ladder_levels(levels)), min_clear) \
        .select("player_id", "grade")


def item_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, players and pass share per listed item."""
    build = LeaderboardBuild(spark, data_dir)
    # Aggregated first, so that a hot item is one row by the time it meets the listed items.
    return rankings.item_play_stats(build.conformed).join(build.listed_keys, KEY, "left_semi")


def ladder_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per grade on each ladder."""
    return marts.grade_distribution(LeaderboardBuild(spark, data_dir).grades)


def grade_promotions(spark: SparkSession, data_dir: str, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Players whose ladder grade is new or has risen through pages landed since a time (UTC)."""
    build = LeaderboardBuild(spark, data_dir)
    rows = rankings.conform_rankings(build.tables.ranking_rows, build.tables.ranking_detail_rows, keep=["landed_at"])
    return marts.grade_promotions(rows, build.ladder_levels, since)


def item_pass_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ladder grade and listed item: players of that grade with a result, and the share who passed."""
    build = LeaderboardBuild(spark, data_dir)
    rates = marts.pass_rate_by_grade(rankings.best_records(build.conformed), build.grades)
    return rates.join(build.listed_keys, KEY, "left_semi").select(*rates.columns)


# ---------------------------------------------------------------- catalogs x players

def player_catalog_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, catalog and level: items played and passed."""
    build = LeaderboardBuild(spark, data_dir)
    return marts.player_catalog_progress(build.levels, rankings.best_records(build.conformed, ["player_id"]))


def level_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog and level: items, pairs and pass rate."""
    build = LeaderboardBuild(spark, data_dir)
    return marts.level_pass_rates(build.levels, rankings.best_records(build.conformed))


def catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared items and Jaccard index of each pair of catalogs."""
    return marts.catalog_overlap(LeaderboardBuild(spark, data_dir).levels)


def approx_players_per_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players and exact records per catalog."""
    build = LeaderboardBuild(spark, data_dir)
    return marts.approx_players_per_catalog(build.levels, build.conformed)


def catalog_resolution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog: how many listings carry a hash, are known to the
    refreshed registry, resolve to an item, or are rejected."""
    build = LeaderboardBuild(spark, data_dir)
    return marts.resolution_summary(build.kept, build.refreshed_registry)


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: landed rows, items, passes, first and last landing."""
    t = LeaderboardBuild(spark, data_dir).tables
    return marts.player_activity(rankings.conform_rankings(t.ranking_rows, t.ranking_detail_rows,
                                                           keep=["landed_at"]))


def level_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog's levels in every other catalog's scale, through the items both list."""
    return conversion.level_conversion(LeaderboardBuild(spark, data_dir).levels)
