"""What changed: differences of the published tables since a time, and a season merged into the standings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks import schemas
from lampworks.functions.sizing import frozen_side
from lampworks.operators import rankings, seasons
from lampworks.plans.build import KEY, LeaderboardBuild
from lampworks.session import scratch_path
from lampworks.sources.files import read_written, write_table
from lampworks.sources.tables import LandedTables

TABLES = {"level": ("levels", schemas.LEVEL), "item": ("item_table", schemas.ITEM),
          "player": ("players", schemas.PLAYER), "grade": ("grades", schemas.GRADE)}


def _copies(rows: DataFrame, name: str, columns: list[str], before: Column, after: Column) -> DataFrame:
    """Distinct rows of a table whose number of copies differs between the two states."""
    fields = F.array(*[F.col(c).cast("string") for c in columns])
    return (rows.groupBy(*columns).agg(F.count_if(before).alias("copies_before"), F.count_if(after).alias("copies_after"))
            .where("copies_before <> copies_after")
            .select(F.lit(name).alias("table_name"), fields.alias("fields"), "copies_before", "copies_after"))


def _record_changes(old: LeaderboardBuild, new: LeaderboardBuild, since: Column) -> DataFrame:
    """Changes of the record table, the large one, from a single scan of the landed rows."""
    listed = frozen_side(old.levels.select(*KEY, F.lit(True).alias("was"), F.lit(False).alias("is"))
                         .unionByName(new.levels.select(*KEY, F.lit(False).alias("was"), F.lit(True).alias("is")))
                         .groupBy(*KEY).agg(F.max("was").alias("was"), F.max("is").alias("is")))
    rows = rankings.conform_rankings(new.tables.ranking_rows, new.tables.ranking_detail_rows, keep=["landed_at"])
    columns = schemas.RECORD.names
    return _copies(rows.join(listed, KEY), "record", columns, F.col("was") & (F.col("landed_at") < since), F.col("is"))


def publish_changes(spark: SparkSession, data_dir: str, since: str = "2020-01-01 00:00:00",
                    output_dir: str | None = None) -> DataFrame:
    """Every row that differs in the five published tables since ``since`` (UTC), with its copies before and after.

    Before, only lookup answers and leaderboard rows that had landed by then
    count; catalogs and the landed registry are the same for both.  A changed
    row appears in its old and in its new form.  The changes are written as a
    table under ``output_dir`` and returned as written.
    """
    out = output_dir or scratch_path(spark, "changes")
    old = LeaderboardBuild(spark, data_dir, os.path.join(out, "before"), until=since)
    new = LeaderboardBuild(spark, data_dir, os.path.join(out, "after"))
    for build in (old, new):
        build.publish_levels()
    changes = _record_changes(old, new, F.lit(since).cast("timestamp_ntz"))
    for name, (table, schema) in TABLES.items():
        states = (getattr(build, table).select(*schema.names, F.lit(build is new).alias("_new")) for build in (old, new))
        both = next(states).unionByName(next(states))
        changes = changes.unionByName(_copies(both, name, schema.names, ~F.col("_new"), F.col("_new")))
    write_table(changes, os.path.join(out, "changes"))
    return read_written(spark, os.path.join(out, "changes"))


def merge_season_results(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the season's results into every player's best clear per item and report each as new, improved or unchanged.

    The full merged standings are written as a new table under ``output_dir``.
    """
    tables = LandedTables(spark, data_dir)
    best = rankings.best_records(rankings.conform_rankings(tables.ranking_rows, tables.ranking_detail_rows))
    out = os.path.join(output_dir or scratch_path(spark, "season"), "standings")
    write_table(seasons.merge_season(best, tables.season_records), out)
    merged = read_written(spark, out)
    return merged.where("change IS NOT NULL")
