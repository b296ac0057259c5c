"""Voted note counts kept current while landed pages stream in.

The vote counts per (item, note count) are the state of a streaming
aggregation, kept in the checkpoint across restarts.  Each micro-batch
receives the counts that changed, upserts them into a tally snapshot and
recomputes the winner of only the items it touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampworks.functions import votes
from lampworks.session import scratch_path
from lampworks.streaming import snapshots
from lampworks.streaming.sources import DEFAULT_FILES_PER_TRIGGER, conformed_stream, run_stream

KEY = ["item_type", "item_id"]
TALLY_SCHEMA = T.StructType([T.StructField("item_type", T.StringType()),
                             T.StructField("item_id", T.StringType()),
                             T.StructField("num_notes", T.LongType()),
                             T.StructField("votes", T.LongType())])
RESULT_SCHEMA = T.StructType([T.StructField("item_type", T.StringType()),
                              T.StructField("item_id", T.StringType()),
                              T.StructField("num_notes", T.LongType())])


def run_note_consensus(spark: SparkSession, data_dir: str, out: str,
                       max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
                       stop_after_batches: int | None = None) -> None:
    tally_dir, result_dir = os.path.join(out, "tally"), os.path.join(out, "consensus")
    rows = conformed_stream(spark, data_dir, keep=(), max_files_per_trigger=max_files_per_trigger)
    counts = (rows.where(F.col("item_type").isNotNull() & F.col("item_id").isNotNull())
              .groupBy(*KEY, "num_notes").agg(F.count(F.lit(1)).cast("long").alias("votes")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        snapshots.upsert(spark, tally_dir, batch, KEY + ["num_notes"], batch_id)
        touched = batch.select(*KEY).distinct()
        tally = snapshots.latest(spark, tally_dir, TALLY_SCHEMA).join(touched, KEY, "left_semi")
        winners = votes.winner(tally, KEY, "num_notes").persist()
        snapshots.upsert(spark, result_dir, winners, KEY, batch_id)
        winners.unpersist()
        batch.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    run_stream(writer, None, stop_after_batches)


def streaming_note_consensus(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stream over everything landed and return the voted counts."""
    out = output_dir or scratch_path(spark, "note-consensus")
    run_note_consensus(spark, data_dir, out)
    return snapshots.latest(spark, os.path.join(out, "consensus"), RESULT_SCHEMA)
