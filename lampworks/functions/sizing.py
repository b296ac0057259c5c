"""Broadcast a join side only behind a measured bound on its size.

A derived table (item keys, votes per item, ladder levels) has no size the
planner can trust: join estimates multiply, so the planner plans a shuffle of
the large side, and adaptive execution only switches to a broadcast after
that shuffle has run.  ``frozen_side`` therefore materialises the small side
once (a reliable checkpoint), counts it, and hints a broadcast when the count
is within the bound, so the large table is joined in place without moving.
Beyond the bound the frozen table is returned unhinted and the join is a
shuffle join, with AQE splitting any hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampworks.session import checkpoint_root

# Manifests and catalog indexes list catalogs, not items; this many rows is
# far more than any real one and still a trivial broadcast.
SMALL_TABLE_ROWS = 100_000

# Per-item tables with a few narrow columns: a million rows is tens of MB.
ITEM_TABLE_ROWS = 1_000_000

# Rows that one task groups when nearly every row is a group of its own: about 100 MB.
GROUPED_ROWS = 500_000


def spread(df: DataFrame, keys: Sequence[str], rows: int = GROUPED_ROWS) -> DataFrame:
    """``df`` in partitions by ``keys``, about ``rows`` rows in each however large it is.

    For a grouping by ``keys`` that hardly shrinks its input.  Grouping such
    rows before they are shuffled saves nothing, and needs memory for all rows
    of a file split.  ``df`` should be cheap to count, like a scan.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))
    return df.repartition(tasks, *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``
    unchanged so the planner falls back to a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled_side(df: DataFrame) -> DataFrame:
    """``df`` as a join side that is never broadcast.

    For tables that grow with the items and meet others of that kind.  Each
    broadcast passes its rows through the driver, and a job with many such
    joins would send it a multiple of the table.
    """
    return df.hint("merge")


def frozen_side(df: DataFrame, max_rows: int = ITEM_TABLE_ROWS) -> DataFrame:
    """Materialise ``df`` and hint a broadcast if it has at most ``max_rows`` rows."""
    checkpoint_root(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    if frozen.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(frozen)
    return frozen
