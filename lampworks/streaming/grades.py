"""Ladder grades kept current while landed pages stream in.

Passed rows of the stream are joined to the static ladder levels (catalogs
and registry do not stream); the highest grade per (player, ladder) is the
state of a streaming max aggregation, so a grade never decreases, and each
micro-batch upserts the grades that changed into the grade table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lampworks import schemas
from lampworks.operators import marts
from lampworks.plans.build import LeaderboardBuild
from lampworks.session import scratch_path
from lampworks.streaming import snapshots
from lampworks.streaming.sources import DEFAULT_FILES_PER_TRIGGER, conformed_stream, run_stream

GRADE_KEY = ["player_id", "ladder_name"]


def run_grade_updates(spark: SparkSession, data_dir: str, out: str,
                      max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                      stop_after_batches: int | None = None) -> None:
    build = LeaderboardBuild(spark, data_dir, os.path.join(out, "catalog"))
    build.use_registry_snapshot(build.publish_registry())
    ladders = build.ladder_levels
    rows = conformed_stream(spark, data_dir, keep=(), max_files_per_trigger=max_files_per_trigger)
    grades = marts.ladder_grades(rows, ladders)
    grade_dir = os.path.join(out, "grade")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        snapshots.upsert(spark, grade_dir, batch, GRADE_KEY, batch_id)
        batch.unpersist()

    writer = (grades.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    run_stream(writer, None, stop_after_batches)


def streaming_grade_updates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stream over everything landed and return the grade table."""
    out = output_dir or scratch_path(spark, "grade-updates")
    run_grade_updates(spark, data_dir, out)
    return snapshots.latest(spark, os.path.join(out, "grade"), schemas.GRADE)
