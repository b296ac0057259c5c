"""Translating the levels of one catalog into those of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["item_type", "item_id"]


def level_conversion(levels: DataFrame) -> DataFrame:
    """What a catalog's level corresponds to in every other catalog that shares items with it.

    Per level and other catalog: how many shared items have the level
    (``items``), the level that most of them have there (``to_level``, ties to the
    smallest text) and the share that has it (``agreement``).  Items that are
    listed alike in the same catalogs are counted first and compared once.
    """
    listed = (levels.select(*KEY, F.struct("catalog_name", "level").alias("at")).distinct()
              .groupBy(*KEY).agg(F.sort_array(F.collect_list("at")).alias("places"))
              .groupBy("places").agg(F.count(F.lit(1)).alias("n")))
    pairs = (listed.select("n", "places", F.explode("places").alias("source"))
             .select("n", "source", F.explode(F.filter("places", lambda p: p["catalog_name"] != F.col("source.catalog_name"))).alias("there"),
                     F.col("places")))
    to = F.col("there.catalog_name")
    # An item with several levels there counts for each of them, but once among the items.
    same = F.filter("places", lambda p: p["catalog_name"] == F.col("there.catalog_name"))
    first = F.when(F.col("there") == same[0], F.col("n")).otherwise(0)
    counted = pairs.groupBy(F.col("source.catalog_name").alias("from_catalog"), F.col("source.level").alias("from_level"),
                            to.alias("to_catalog"), F.col("there.level").alias("to_level")).agg(
        F.sum("n").alias("agreeing"), F.sum(first).alias("items"))
    best = F.min(F.struct((-F.col("agreeing")).alias("n"), "to_level"))
    return (counted.groupBy("from_catalog", "from_level", "to_catalog").agg(best.alias("best"), F.sum("items").alias("items"))
            .select("from_catalog", "from_level", "to_catalog", "best.to_level", "items", (-F.col("best.n") / F.col("items")).alias("agreement")))
