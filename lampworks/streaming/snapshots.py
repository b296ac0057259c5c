"""Versioned tables for upserts from streaming micro-batches.

Rows are dealt to buckets by the hash of their key.  Each micro-batch writes a
new version, named by its batch id, of only the buckets that hold changed keys;
a replayed batch (after a restart) rewrites the same version from the same
earlier ones, so upserts are idempotent.  Readers take each bucket's newest
complete version.

The number of buckets is part of a version's name and follows the table's
size: once buckets outgrow their bound, the next batch deals all rows to twice
as many or more, and readers leave the versions before it aside.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)(?:-of-(\d+))?$")
FIRST_BUCKETS = 8
UNNAMED_BUCKETS = 64  # of versions whose name holds no number
# Mean size of the buckets that a batch rewrites beyond which a table gets more.
BUCKET_BYTES = 64 << 20


def versions(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """Number, bucket count and folder name of the complete versions under
    ``path`` (listed through Hadoop's FileSystem, so any cluster storage works)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m[1]), int(m[2] or UNNAMED_BUCKETS), m[0]))
    return sorted(found)


def layout(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, dict[int, str]]:
    """The number of buckets, and the folder with the newest complete version of
    each that has rows (older than ``before`` if given)."""
    jvm = spark.sparkContext._jvm
    buckets, found = FIRST_BUCKETS, {}
    for version, count, name in versions(spark, path):
        if before is not None and version >= before:
            break
        if count != buckets:
            buckets, found = count, {}
        folder = jvm.org.apache.hadoop.fs.Path(path, name)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(folder):
            key, _, bucket = status.getPath().getName().partition("=")
            if key == "_bucket":
                found[int(bucket)] = status.getPath().toString()
    return buckets, found


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder with the newest complete version of each bucket."""
    return layout(spark, path)[1]


def _mean_bytes(spark: SparkSession, folders: list[str]) -> float:
    sizes = []
    for folder in folders:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        sizes.append(fs.getContentSummary(at).getLength())
    return sum(sizes) / max(1, len(sizes))


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def latest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table as the newest complete versions have it, or an empty one."""
    return _read(spark, list(bucket_folders(spark, path).values()), schema)


def upsert(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], batch_id: int,
           bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write version ``batch_id`` of the buckets that ``changes`` touches, with
    ``changes`` replacing rows of the same keys.  ``changes`` is read several
    times: persist it if it is dear to compute.  Where the touched buckets are
    larger than ``bucket_bytes`` on average, the whole table gets more buckets."""
    def bucket_of(count: int) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")

    buckets, folders = layout(spark, path, before=batch_id)
    touched = {row[0] for row in changes.select(bucket_of(buckets)).distinct().collect()}
    old = [folder for b, folder in folders.items() if b in touched]
    size, grown = _mean_bytes(spark, old), buckets
    while size * buckets > bucket_bytes * grown:
        grown *= 2
    current = _read(spark, old if grown == buckets else list(folders.values()), changes.schema)
    # Null is a key value like any other.
    replaced = changes.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    merged = current.join(replaced, same, "left_anti").unionByName(changes)
    (merged.withColumn("_bucket", bucket_of(grown)).repartition("_bucket")
     .write.mode("overwrite").partitionBy("_bucket").parquet(os.path.join(path, f"v={batch_id}-of-{grown}")))
