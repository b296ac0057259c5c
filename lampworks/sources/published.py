"""The five result tables as CSV files under the names their readers know.

Each file is a folder of part files with a header each, so no table passes
through one task.  Null is an empty field; text with commas, quotes or line
breaks is quoted and inner quotes are doubled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File name -> (table, published column name -> column).
PUBLISHED_FILES = {
    "item.csv": ("item", {"type": "item_type", "lr2_id": "item_id", "lr2_hash": "item_hash", "title": "title",
                          "num_notes": "num_notes"}),
    "player.csv": ("player", {"lr2_id": "player_id", "name": "name"}),
    "record.csv": ("record", {"item_type": "item_type", "item_lr2_id": "item_id", "player_lr2_id": "player_id",
                              "clear": "clear", "pg": "pg", "gr": "gr", "minbp": "minbp"}),
    "level.csv": ("level", {"type": "item_type", "lr2_id": "item_id", "bms_table_name": "catalog_name",
                            "level": "level"}),
    "dan.csv": ("grade", {"lr2_id": "player_id", "dan_name": "ladder_name", "dan": "grade"}),
}

_FORMAT = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_published(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write every published file into ``folder``, which must not hold them yet."""
    for file, (table, columns) in PUBLISHED_FILES.items():
        named = tables[table].select(*[F.col(c).cast("string").alias(name) for name, c in columns.items()])
        named.write.options(**_FORMAT).csv(f"{folder}/{file}")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the published files: ``file``, its ``header`` and the ``fields`` as text.

    An empty field is ``''``, whether it was null or empty text.  A file whose
    header is not the published one, or a malformed row, fails the job.
    """
    rows = None
    for file, (_, columns) in PUBLISHED_FILES.items():
        names = list(columns)
        raw = (spark.read.options(**_FORMAT, multiLine="true", mode="FAILFAST", enforceSchema="false")
               .schema(", ".join(f"`{n}` string" for n in names)).csv(f"{folder}/{file}"))
        one = raw.select(F.lit(file).alias("file"), F.array(*map(F.lit, names)).alias("header"),
                         F.array(*[F.coalesce(F.col(n), F.lit("")) for n in names]).alias("fields"))
        rows = one if rows is None else rows.unionByName(one)
    return rows
