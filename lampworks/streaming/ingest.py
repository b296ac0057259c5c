"""Incremental ingest of landed leaderboard pages into one compacted table.

Both landed tables are read as file streams.  The stream checkpoint records
which files were taken, and the Parquet file sink commits each micro-batch
in its own log, so after any number of stops and restarts every landed row
is in the compacted table exactly as often as it was landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lampworks.session import scratch_path
from lampworks.streaming.sources import DEFAULT_FILES_PER_TRIGGER, conformed_stream, run_stream

COLUMNS = ["file_name", "item_type", "item_id", "player_id", "player_name", "clear", "pg", "gr",
           "minbp", "num_notes", "landed_at"]


def run_ingest(spark: SparkSession, data_dir: str, table_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
               stop_after_batches: int | None = None) -> None:
    """Process landed files not taken yet and append their rows to ``table_dir``."""
    rows = conformed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger).select(*COLUMNS)
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    run_stream(writer, table_dir, stop_after_batches)


def ingest_rankings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest every landed file once and return the compacted table."""
    out = output_dir or scratch_path(spark, "ingest")
    table_dir, checkpoint_dir = os.path.join(out, "rankings"), os.path.join(out, "_checkpoint")
    run_ingest(spark, data_dir, table_dir, checkpoint_dir)
    return spark.read.parquet(table_dir).select(*COLUMNS)
