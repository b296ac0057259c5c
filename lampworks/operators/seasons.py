"""Merging a season's results into players' best clears."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STANDING = ["item_type", "item_id", "player_id"]


def merge_season(standings: DataFrame, season: DataFrame) -> DataFrame:
    """Both sides' best clears, one row for each item and player of either.

    ``clear_before`` and ``clear_after`` are the clears without and with the
    season; a clear never falls, and a missing one never replaces another.
    ``change`` is ``new``, ``improved``, ``unchanged``, or null where the season
    has no result.
    """
    results = season.groupBy(*STANDING).agg(F.max("clear").alias("result"))
    both = (standings.select(*STANDING, F.col("clear").alias("clear_before"), F.lit(True).alias("known"))
            .join(results.withColumn("played", F.lit(True)), STANDING, "full"))
    after = F.greatest("clear_before", "result")
    better = after.isNotNull() & (F.col("clear_before").isNull() | (F.col("clear_before") < after))
    change = (F.when(F.col("played").isNull(), F.lit(None)).when(F.col("known").isNull(), "new")
              .when(better, "improved").otherwise("unchanged"))
    return both.select(*STANDING, "clear_before", after.alias("clear_after"), change.alias("change"))
