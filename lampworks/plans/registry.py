"""Registry jobs: reading, resolving against, refreshing and building the
hash registry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.operators import catalog, history, identity, registry, titles
from lampworks.session import scratch_path
from lampworks.sources.documents import parse_documents, read_written_document, write_document
from lampworks.sources.files import read_written, write_table
from lampworks.sources.tables import LandedTables

LISTING_OUT = ["listing_pos", "catalog_name", "item_type", "item_id", "item_hash", "level", "title"]


def _kept(t: LandedTables) -> DataFrame:
    return catalog.union_catalogs(t.catalog_sources, t.catalog_listings)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry state: one value per hash, numbered in first-entry order."""
    return registry.read_registry(LandedTables(spark, data_dir).hash_registry)


def parse_hash_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest lookup answer per hash, parsed into type, id and status."""
    return registry.parse_hash_lookups(LandedTables(spark, data_dir).hash_lookups)


def resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings with type and id overwritten where the hash is registered."""
    t = LandedTables(spark, data_dir)
    return registry.resolve_ids(_kept(t), registry.registry_values(t.hash_registry)).select(*LISTING_OUT)


def resolve_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings with the hash overwritten by the registered item's latest hash."""
    t = LandedTables(spark, data_dir)
    inverse = registry.invert_registry(registry.registry_values(t.hash_registry))
    return registry.resolve_hashes(_kept(t), inverse).select(*LISTING_OUT)


def resolve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept listings resolved by hash, then given their item's latest hash."""
    t = LandedTables(spark, data_dir)
    return registry.resolve_catalog(_kept(t), registry.registry_values(t.hash_registry)).select(*LISTING_OUT)


def distinct_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank hashes the loaded catalogs mention."""
    return registry.distinct_hashes(_kept(LandedTables(spark, data_dir)))


def unknown_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentioned hashes the registry does not know: the lookup work list."""
    t = LandedTables(spark, data_dir)
    return registry.unknown_hashes(_kept(t), t.hash_registry)


def harvest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry built from listings that carry type, id and hash together."""
    return registry.numbered(registry.harvest_registry(_kept(LandedTables(spark, data_dir))))


def invert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered item with the hash placed last in registry order."""
    values = registry.registry_values(LandedTables(spark, data_dir).hash_registry)
    return registry.invert_registry(values).select("item_type", "item_id", "item_hash")


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items reached through two or more hashes, with every hash in order."""
    return registry.alias_groups(registry.registry_values(LandedTables(spark, data_dir).hash_registry))


def merge_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found lookup answers upserted into the registry; the answers win."""
    t = LandedTables(spark, data_dir)
    found = registry.parse_hash_lookups(t.hash_lookups).where(F.col("status") == "found")
    return registry.numbered(registry.merge_registries(registry.registry_values(t.hash_registry), found))


def dedupe_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listing per item after id resolution, in manifest and file order."""
    t = LandedTables(spark, data_dir)
    resolved = registry.resolve_ids(_kept(t), registry.registry_values(t.hash_registry))
    return registry.dedupe_resolved(resolved).select(*LISTING_OUT)


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose own type and id disagree with their registered hash."""
    t = LandedTables(spark, data_dir)
    return registry.registry_conflicts(_kept(t), registry.registry_values(t.hash_registry))


def match_rejects_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rejected listing, the known item that carries its title."""
    t = LandedTables(spark, data_dir)
    resolved = registry.resolve_ids(_kept(t), registry.registry_values(t.hash_registry))
    return registry.match_titles(registry.split_unresolved(resolved)[1], resolved)


def match_rejects_by_similar_title(spark: SparkSession, data_dir: str, min_similarity: float = 0.6) -> DataFrame:
    """For each rejected listing whose title no known item carries, the item with the most similar title."""
    t = LandedTables(spark, data_dir)
    resolved = registry.resolve_ids(_kept(t), registry.registry_values(t.hash_registry))
    return titles.match_similar_titles(registry.split_unresolved(resolved)[1], resolved, min_similarity)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which item each hash meant, from which landed registry document on."""
    return history.registry_history(parse_documents(LandedTables(spark, data_dir).registry_documents))


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashes and items that registry, lookup answers and catalogs connect."""
    t = LandedTables(spark, data_dir)
    found = registry.parse_hash_lookups(t.hash_lookups).where(F.col("status") == "found")
    return identity.identity_groups(identity.identity_links(t.hash_registry, found, _kept(t)))


def refresh_registry(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Registry refresh job: add landed answers for unknown catalog hashes.

    Writes the new registry snapshot and the misses table (unknown hashes
    without a usable answer) under ``output_dir`` (a new folder in the shared
    checkpoint folder by default) and returns the snapshot as written.
    """
    t = LandedTables(spark, data_dir)
    values, misses = registry.refresh_registry(registry.registry_values(t.hash_registry), _kept(t),
                                               registry.parse_hash_lookups(t.hash_lookups))
    out = output_dir or scratch_path(spark, "registry-refresh")
    write_table(registry.numbered(values), os.path.join(out, "registry"))
    write_table(misses, os.path.join(out, "misses"))
    return read_written(spark, os.path.join(out, "registry"))


def registry_document_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh the registry of the landed JSON documents and publish it as one document.

    Writes the document and the misses table under ``output_dir`` (a new
    folder in the shared checkpoint folder by default) and returns the
    registry as read back from the document.
    """
    t = LandedTables(spark, data_dir)
    out = output_dir or scratch_path(spark, "registry-document")
    landed = registry.registry_values(parse_documents(t.registry_documents))
    values, misses = registry.refresh_registry(landed, _kept(t), registry.parse_hash_lookups(t.hash_lookups))
    write_document(registry.numbered(values), os.path.join(out, "document"))
    write_table(misses, os.path.join(out, "misses"))
    return registry.read_registry(read_written_document(spark, os.path.join(out, "document")))


def bootstrap_registry(spark: SparkSession, data_dir: str, pattern: str = "//diff.example.org",
                       output_dir: str | None = None) -> DataFrame:
    """Registry harvested from third-party catalogs whose url contains ``pattern``.

    Writes the snapshot and a per-source status table (loaded or missing)
    and returns the snapshot as written.
    """
    t = LandedTables(spark, data_dir)
    values, status = registry.bootstrap_registry(t.source_index, t.wide_listings, pattern)
    out = output_dir or scratch_path(spark, "registry-bootstrap")
    write_table(registry.numbered(values), os.path.join(out, "registry"))
    write_table(status, os.path.join(out, "sources"))
    return read_written(spark, os.path.join(out, "registry"))
