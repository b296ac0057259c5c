"""Missing-value tests and the cleaning rules of catalog listings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that count as "no value" in id and hash cells, besides null.
DEFAULT_SENTINELS = ("", "0")

# The two item types a leaderboard knows.
ITEM_TYPES = ("bms", "course")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> Column:
    """True when the cell is null or exactly equal to one of the sentinels.

    There is no trimming: ``' 0'`` and ``'00'`` are values.
    """
    col = _col(c)
    values = list(sentinels)
    if not values:
        return col.isNull()
    return col.isNull() | col.isin(values)


def null_if_blank(c: str | Column, sentinels: Iterable[str] = ("",)) -> Column:
    """The cell itself, or null when it is blank."""
    col = _col(c)
    return F.when(~is_blank(col, sentinels), col)


def clean_item_type(c: str | Column = "item_type") -> Column:
    """Keep an item type only when it is exactly one of the known types."""
    col = _col(c)
    return F.when(col.isin(list(ITEM_TYPES)), col)
