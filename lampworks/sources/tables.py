"""Access to the landed input tables stored as Parquet under one folder.

Every table is read lazily with its declared schema so that Catalyst can push
filters and column pruning down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks import schemas

TABLE_SCHEMAS = {
    "catalog_sources": schemas.CATALOG_SOURCES,
    "catalog_listings": schemas.CATALOG_LISTINGS,
    "hash_registry": schemas.HASH_REGISTRY,
    "hash_lookups": schemas.HASH_LOOKUPS,
    "ranking_rows": schemas.RANKING_ROWS,
    "ranking_detail_rows": schemas.RANKING_DETAIL_ROWS,
    "source_index": schemas.SOURCE_INDEX,
    "wide_listings": schemas.WIDE_LISTINGS,
    "season_records": schemas.SEASON_RECORDS,
    "registry_documents": schemas.REGISTRY_DOCUMENTS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; columns are selected in schema order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


# Tables whose rows land over time, and when each did.
LANDING_TIMES = {"hash_lookups": "looked_up_at", "ranking_rows": "landed_at", "ranking_detail_rows": "landed_at"}


class LandedTables:
    """The input tables of one landing folder, read on first use.

    With ``until`` (a UTC time) they are as they were then: rows that landed
    at that time or later are left out.
    """

    def __init__(self, spark: SparkSession, root: str, until: str | None = None):
        self.spark = spark
        self.root = root
        self.until = until
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            table = read_table(self.spark, self.root, name)
            if self.until and name in LANDING_TIMES:
                table = table.where(F.col(LANDING_TIMES[name]) < F.lit(self.until).cast("timestamp_ntz"))
            self._cache[name] = table
        return self._cache[name]
