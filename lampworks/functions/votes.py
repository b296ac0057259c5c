"""Majority votes over a value column, computed as two aggregations.

Votes are first tallied per (group, value).  The tally is a partial
aggregation: every task pre-counts its rows before the shuffle, so a group that
holds a large share of all rows is reduced to one row per distinct value and
task before anything moves.  The winner is then picked per group from the
small tally table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tally(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Rows (keys..., value, votes); a null value is tallied as its own row."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys, value).agg(agg.cast("long").alias("votes"))


def winner(tallied: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """One row per group: the most frequent non-null value, ties to the
    smallest value; null when every value is null."""
    order = F.struct(F.col(value).isNull().alias("missing"), (-F.col("votes")).alias("neg_votes"),
                     F.col(value).alias("v"))
    return tallied.groupBy(*keys).agg(F.min_by(F.col(value), order).alias(out or value))


def all_winners(tallied: DataFrame, keys: Sequence[str], value: str,
                out: str = "winners", votes_out: str = "votes") -> DataFrame:
    """One row per group: every non-null value with the top count, ascending,
    and that count (an empty array and 0 when every value is null)."""
    counted = F.when(F.col(value).isNotNull(), F.col("votes"))
    top = tallied.withColumn("_top", F.max(counted).over(Window.partitionBy(*keys)))
    return top.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(counted == F.col("_top"), F.col(value)))).alias(out),
        F.coalesce(F.max("_top"), F.lit(0)).cast("long").alias(votes_out))
