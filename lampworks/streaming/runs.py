"""Collection runs of each item as its pages land.

The stream takes every landed file once, in any order, into the compacted
table; its checkpoint lets a restart resume.  The runs are cut from all rows
taken so far, so a late file may extend a run or join two, and none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lampworks.operators import runs
from lampworks.streaming.ingest import ingest_rankings


def collection_runs(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take what has landed since the last call with this ``output_dir``, and return every item's runs."""
    return runs.collection_runs(ingest_rankings(spark, data_dir, output_dir))
