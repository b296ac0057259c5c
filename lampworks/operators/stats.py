"""Exact and approximate order statistics of score rates per item.

The exact median does not gather a group into one task: all rates are
range-sorted by (item, rate) across the cluster, numbered globally, and each
item's middle ranks are found from its first global number and its count.  A
hot item is thereby spread over as many sorted partitions as its size needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampworks.functions.positions import with_position
from lampworks.functions.sizing import frozen_side

KEY = ["item_type", "item_id"]


def exact_median(rates: DataFrame, value: str = "rate", tie: str = "player_id") -> DataFrame:
    """Per item: count, median (mean of the two middle values for even
    counts), min and max of ``value``."""
    numbered = with_position(rates.select(*KEY, tie, value), [*KEY, value, tie], name="_pos")
    per_item = frozen_side(numbered.groupBy(*KEY).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("players"),
        F.min(value).alias("min_rate"), F.max(value).alias("max_rate")))
    lo = F.col("_start") + F.floor((F.col("players") - 1) / 2)
    hi = F.col("_start") + F.floor(F.col("players") / 2)
    middle = numbered.join(per_item.select(*KEY, "_start", "players"), KEY, "inner") \
        .where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    medians = middle.groupBy(*KEY).agg(F.avg(value).alias("median_rate"))
    return per_item.join(medians, KEY, "inner").select(
        *KEY, F.col("players").cast("long"), F.col("median_rate").cast("double"),
        F.col("min_rate").cast("double"), F.col("max_rate").cast("double"))


def approx_quartiles(rates: DataFrame, min_players: int = 100, value: str = "rate",
                     accuracy: int = 10_000) -> DataFrame:
    """Per item with at least ``min_players`` rates: approximate 25th, 50th and
    75th percentiles (rank error about 1/accuracy of the count) and the exact
    count.  The quantile summaries merge partially before the shuffle."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (rates.groupBy(*KEY).agg(F.count(F.lit(1)).cast("long").alias("players"), q.alias("_q"))
            .where(F.col("players") >= min_players)
            .select(*KEY, "players", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))
