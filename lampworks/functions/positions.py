"""Dense 1-based positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted instead, each row gets its
partition index and its place inside the partition, the result is frozen with
a reliable checkpoint (so a recomputation after a lost executor cannot shift
any number), and each partition's offset is the sum of the sizes of the
partitions before it.  Only the per-partition counts, one row per partition,
are gathered in one place, and only they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampworks.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  start: int = 1) -> DataFrame:
    """Add ``name``: ``start`` + the row's place in ``order``.

    ``order`` must be a total order (ties broken by a unique column), or the
    numbering of tied rows is arbitrary.
    """
    checkpoint_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.orderBy(*order_cols)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged
              .withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
              .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + start)
                        .cast("long"))
            .drop("_row_id", "_part", "_local", "_offset"))
