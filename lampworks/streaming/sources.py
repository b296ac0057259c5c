"""Streaming reads of landed leaderboard tables."""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession

from lampworks.operators import rankings
from lampworks.sources.tables import TABLE_SCHEMAS, table_path


def stream_location(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    A folder is watched as is.  A table stored as a single file is watched
    through a glob that matches exactly that file, since the source lists a
    folder or a pattern.  The path may lie in any storage that Spark reads.
    """
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(at) and fs.getFileStatus(at).isFile():
        folder, name = os.path.split(path)
        return os.path.join(folder, "[" + _glob.escape(name[0]) + "]" + _glob.escape(name[1:]))
    return path


# A backlog of landed files is taken in micro-batches of at most this many
# files, so a restart after a long stop does not become one huge batch.
DEFAULT_FILES_PER_TRIGGER = 10_000


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(spark, table_path(data_dir, name)))


def conformed_stream(spark: SparkSession, data_dir: str, keep=("file_name", "landed_at"),
                     max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Both routes' landed rows as one stream of conformed rows."""
    rows = read_stream(spark, data_dir, "ranking_rows", max_files_per_trigger)
    detail = read_stream(spark, data_dir, "ranking_detail_rows", max_files_per_trigger)
    return rankings.conform_rankings(rows, detail, keep=keep)


def run_stream(writer, start_arg: str | None = None, stop_after_batches: int | None = None) -> None:
    """Start a configured ``DataStreamWriter`` and run it.

    By default every available file is processed and the query ends.  With
    ``stop_after_batches`` the query is stopped once that many micro-batches
    have committed (a planned stop); a later run resumes from the checkpoint.
    """
    if stop_after_batches is None:
        query = writer.trigger(availableNow=True).start(*([start_arg] if start_arg else []))
        query.awaitTermination()
        return
    query = writer.trigger(processingTime="500 milliseconds").start(*([start_arg] if start_arg else []))
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress and progress.get("batchId", -1) >= stop_after_batches - 1:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
