"""Clear status of the two fetch routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clear labels of the by-id route, in ordinal order 0 to 7.
CLEAR_LABELS = ("NO PLAY", "FAILED", "EASY", "CLEAR", "HARD", "FULL COMBO", "PERFECT", "MAX")

# Clear status codes: 1 FAILED, 2 EASY, 3 NORMAL, 4 HARD, 5 FULLCOMBO.
MIN_CLEAR, MAX_CLEAR = 1, 5
# The lowest status that counts as a pass (EASY is not a pass).
PASS_CLEAR = 3


def clear_from_label(label: str | Column, labels=CLEAR_LABELS) -> Column:
    """Ordinal of the label in ``labels`` clamped to 1..5; a null or unlisted
    label gives 1."""
    col = F.col(label) if isinstance(label, str) else label
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), col)  # 1-based, 0 if absent
    ordinal = F.coalesce(pos - 1, F.lit(-1))
    return F.least(F.greatest(ordinal, F.lit(MIN_CLEAR)), F.lit(MAX_CLEAR)).cast("int")


def floor_half(c: str | Column) -> Column:
    """Integer division by two, rounded down; exact for every long because an
    arithmetic right shift floors, also for negative values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.shiftright(col.cast("long"), 1)


def ex_score(pg: str | Column = "pg", gr: str | Column = "gr") -> Column:
    """Score of a record: two points per best-timing hit, one per second-best."""
    p = F.col(pg) if isinstance(pg, str) else pg
    g = F.col(gr) if isinstance(gr, str) else gr
    return p * 2 + g
