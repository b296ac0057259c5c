"""Players, plays and passes of any range of days from small daily summaries.

Distinct players can't be added up over days, so each day keeps a sketch of
them.  Sketches merge, whatever the range, and estimate the number of players
within about 5 % (three standard errors of 1.6 %).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampworks.functions.clears import PASS_CLEAR

SKETCH_BITS = 12  # a sketch has at most 2 ** 12 registers


def daily_activity(rows: DataFrame) -> DataFrame:
    """Per day and item type, and per day over all types (null): ``plays``, ``passes`` and a sketch of ``players``.

    ``plays`` counts the landed rows with a clear status, repeats included.
    """
    played = rows.where("clear IS NOT NULL AND item_type IS NOT NULL").withColumn("day", F.to_date("landed_at"))
    return played.groupingSets([["day", "item_type"], ["day"]], "day", "item_type").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("clear") >= PASS_CLEAR).alias("passes"),
        F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"))


def activity_of(daily: DataFrame, *period: str) -> DataFrame:
    """Daily summaries merged per ``period`` (columns of ``daily``, none for all of it) and item type.

    Filter the days first: a range reads its summaries only, never the landed rows.
    """
    return daily.groupBy(*period, "item_type").agg(
        F.sum("plays").alias("plays"), (F.sum("passes") / F.sum("plays")).alias("pass_share"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"))
