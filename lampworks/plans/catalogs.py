"""Catalog jobs: manifest resolution, the union of loaded catalogs and their audits.

Each job takes the session and the folder of landed tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.functions.blanks import clean_item_type
from lampworks.operators import catalog, registry
from lampworks.session import scratch_path
from lampworks.sources.catalog_files import load_manifest_catalogs, place_of
from lampworks.sources.files import write_table
from lampworks.sources.tables import LandedTables


def resolve_sources(spark: SparkSession, data_dir: str, base: str = catalog.DEFAULT_BASE) -> DataFrame:
    """Manifest locations made absolute: web addresses kept, paths joined to
    ``base`` and normalised."""
    return catalog.resolve_sources(LandedTables(spark, data_dir).catalog_sources, base)


def union_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All loaded catalogs' listings in one table, cleaned and tagged."""
    t = LandedTables(spark, data_dir)
    return catalog.union_catalogs(t.catalog_sources, t.catalog_listings).select(*catalog.LISTING_COLUMNS)


def catalog_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest line: rows landed and status (loaded, shadowed, missing, no_path)."""
    t = LandedTables(spark, data_dir)
    return catalog.catalog_source_status(t.catalog_sources, t.catalog_listings)


def flag_blanks(spark: SparkSession, data_dir: str, sentinels=("", "0")) -> DataFrame:
    """Per listing: whether its id and hash cells are missing."""
    return catalog.flag_blanks(LandedTables(spark, data_dir).catalog_listings, sentinels)


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third-party wide catalog rows in the five-column catalog layout."""
    return catalog.normalize_catalog(LandedTables(spark, data_dir).wide_listings)


def select_sources(spark: SparkSession, data_dir: str, pattern: str = "//diff.example.org") -> DataFrame:
    """Third-party index entries whose url contains ``pattern``, numbered from 0."""
    return catalog.select_sources(LandedTables(spark, data_dir).source_index, pattern)


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings still lacking a type or an id after resolution by the registry."""
    t = LandedTables(spark, data_dir)
    kept = catalog.union_catalogs(t.catalog_sources, t.catalog_listings)
    resolved = registry.resolve_ids(kept, registry.registry_values(t.hash_registry))
    _, rejects = registry.split_unresolved(resolved)
    return rejects.select("listing_pos", "catalog_name", "item_type", "item_id", "item_hash", "reason")


def load_catalog_files(spark: SparkSession, manifest_path: str, landing: str | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Every listing of the catalog files that a CSV manifest names, with its place in its file.

    ``landing`` is the folder with the landed copies of web addresses.  Writes
    how each manifest line fared (loaded, shadowed by a later line of its
    name, or missing) as the table ``sources`` under ``output_dir``.  A
    malformed file fails the job.  Text stays as written; empty cells are null.
    """
    sources, listings, status = load_manifest_catalogs(spark, manifest_path, landing=landing, skip_missing=True)
    reached = F.when(F.col("status").isin("no_path", "remote"), "missing").otherwise(F.col("status"))
    write_table(status.withColumn("status", reached),
                os.path.join(output_dir or scratch_path(spark, "catalog-files"), "sources"))
    names = F.broadcast(sources.select("source_pos", "catalog_name"))
    return listings.select("*", *place_of()).join(names, "source_pos").select(
        "source_pos", "catalog_name", "row_pos", clean_item_type().alias("item_type"), "item_id", "item_hash", "level", "title")
