"""Collection runs: the times at which an item's leaderboard was landed as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampworks.functions.sizing import frozen_side

KEY = ["item_type", "item_id"]
GAP_HOURS = 24


def collection_runs(rows: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Each item's runs; a row that landed ``gap_hours`` or more after the one before begins a new run.

    Pages of a run land together, so the runs are cut from the few distinct
    landing times of an item, and the rows find theirs where they lie.
    ``missing_pages`` counts the page numbers between a run's first and last page
    that none of its files has; it is null if no file has a number.
    """
    item = Window.partitionBy(*KEY).orderBy("landed_at")
    pause = F.col("landed_at") - F.lag("landed_at").over(item) >= F.expr(f"INTERVAL {gap_hours} HOURS")
    times = (rows.select(*KEY, "landed_at").distinct()
             .withColumn("run", F.sum(F.coalesce(pause, F.lit(True)).cast("int")).over(item)))
    spans = frozen_side(times.groupBy(*KEY, "run").agg(
        F.min("landed_at").alias("started_at"), F.max("landed_at").alias("ended_at"))
        .select(F.struct(*KEY).alias("item"), "started_at", "ended_at"))
    placed = rows.join(spans, F.struct(*KEY).eqNullSafe(F.col("item")) & F.col("landed_at").between(
        F.col("started_at"), F.col("ended_at")))
    run = [*KEY, "started_at", "ended_at"]
    page = F.regexp_extract("file_name", r"page-(\d+)", 1)
    files = (placed.groupBy(*run, "file_name").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("page", F.when(page != "", page.cast("long")))
             .groupBy(*run).agg(F.sum("rows").alias("rows"), F.count("file_name").alias("files"),
                                (F.max("page") - F.min("page") + 1 - F.count_distinct("page")).alias("missing_pages")))
    players = placed.select(*run, "player_id").distinct().groupBy(*run).agg(F.count("player_id").alias("players"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in run[:3]]
    players = players.select(*[F.col(c).alias(f"of_{c}") for c in run[:3]], "players")
    return files.join(players, same).select(*run, "rows", "files", "players", "missing_pages")
