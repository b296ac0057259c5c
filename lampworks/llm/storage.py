"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: a lost executor costs a re-read, never a
recomputation, and values that depend on how rows were dealt to tasks stay as
they were written.  Its size is known, so a join can broadcast it behind a
real bound.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.session import checkpoint_root

# Bytes of Parquet up to which a written table is broadcast to a join.
BROADCAST_BYTES = 16 << 20


# Rows that Python workers get at once.  Texts are long, and a worker holds a
# batch several times over.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(docs: DataFrame) -> None:
    """Let the session hand at most ``BATCH_ROWS`` rows at a time to Python workers."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared storage and read back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives ``value`` in Python workers; executors get it once each.

    Unlike a plain broadcast it takes the classes of this package along, so
    executors need no installed copy.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def small_side(table: DataFrame) -> DataFrame:
    """Hint a broadcast of a written table if its files are within the bound.

    A larger table is returned as it is and joins by a shuffle.
    """
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
