"""Catalog integration: manifests, catalog listings and third-party indexes.

A manifest line names a catalog and the location its file was landed from.
When a catalog name is listed more than once, only its last line (largest
``source_pos``) is loaded.  Manifests and indexes list catalogs, so they are
small; they are broadcast behind a row-count check, and the listings, which
grow with the data, are never shuffled to match them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampworks.functions.blanks import DEFAULT_SENTINELS, clean_item_type, is_blank, null_if_blank
from lampworks.functions.paths import is_web_location, resolve_location
from lampworks.functions.positions import with_position
from lampworks.functions.sizing import broadcast_if_small

DEFAULT_BASE = "/srv/manifest"

LISTING_COLUMNS = ["source_pos", "listing_pos", "catalog_name", "item_type", "item_id",
                   "item_hash", "level", "title"]


def resolve_sources(sources: DataFrame, base: str = DEFAULT_BASE, keep: Iterable[str] = ()) -> DataFrame:
    """One row per manifest line with its location made absolute, and the columns in ``keep``.

    Web locations (http or https, any case) are kept; other paths are joined to
    ``base`` unless absolute, then '.' and '..' segments are normalised.
    """
    return sources.select(
        "source_pos", "catalog_name",
        resolve_location("path", base).alias("resolved_path"),
        F.when(F.col("path").isNotNull(), is_web_location("path")).alias("is_url"), *keep)


def last_manifest_lines(sources: DataFrame) -> DataFrame:
    """The manifest line that is loaded for each catalog name: its last one."""
    latest = sources.groupBy("catalog_name").agg(F.max("source_pos").alias("source_pos"))
    return sources.join(latest, ["catalog_name", "source_pos"], "left_semi")


def union_catalogs(sources: DataFrame, listings: DataFrame) -> DataFrame:
    """All kept listings in one table, tagged with catalog name and manifest order.

    A listing is kept when its file path is the path of the last manifest line
    of some catalog name.  Item types other than the known ones become null,
    and empty ids and hashes become null ('0' ids stay).
    """
    loaded = broadcast_if_small(
        last_manifest_lines(sources).where(F.col("path").isNotNull())
        .select("path", "catalog_name", "source_pos"))
    kept = listings.join(loaded, "path", "inner")
    return kept.select(
        "source_pos", "listing_pos", "catalog_name",
        clean_item_type("item_type").alias("item_type"),
        null_if_blank("item_id").alias("item_id"),
        null_if_blank("item_hash").alias("item_hash"),
        "level", "title")


def catalog_source_status(sources: DataFrame, listings: DataFrame) -> DataFrame:
    """Per manifest line: how many listings its file gave and whether it loads.

    ``no_path`` (null path) and ``missing`` (no rows) come before ``shadowed``
    (a later line has the same name); every other line is ``loaded``.
    """
    counts = listings.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    later = Window.partitionBy("catalog_name")
    status = (sources.join(broadcast_if_small(counts), "path", "left")
              .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
              .withColumn("_last", F.max("source_pos").over(later)))
    return status.select(
        "source_pos", "catalog_name", "path", "is_ladder", "rows",
        F.when(F.col("path").isNull(), "no_path")
        .when(F.col("rows") == 0, "missing")
        .when(F.col("source_pos") < F.col("_last"), "shadowed")
        .otherwise("loaded").alias("status"))


def flag_blanks(listings: DataFrame, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> DataFrame:
    """Per listing, whether its id and hash cells are missing (null or a sentinel)."""
    values = list(sentinels)
    return listings.select("listing_pos",
                           is_blank("item_id", values).alias("id_blank"),
                           is_blank("item_hash", values).alias("hash_blank"))


def normalize_catalog(wide: DataFrame) -> DataFrame:
    """Conform wide third-party catalog rows to the five catalog columns.

    The type is always a chart; the id comes from ``bmsid`` and the hash from
    ``md5`` (null when the column is absent).  Values are not cleaned here.
    """
    def pick(name: str):
        return F.col(name) if name in wide.columns else F.lit(None).cast("string")

    carried = [c for c in ("listing_pos", "source_url") if c in wide.columns]
    return wide.select(*carried, F.lit("bms").alias("item_type"), pick("bmsid").alias("item_id"),
                       pick("md5").alias("item_hash"), pick("level").alias("level"),
                       pick("title").alias("title"))


def select_sources(index: DataFrame, pattern: str) -> DataFrame:
    """Index entries whose url contains ``pattern``, numbered from 0 in index order.

    The numbering is a distributed position, so no single task gathers the
    index however long it is.
    """
    chosen = index.where(F.col("url").contains(pattern)).select("entry_pos", "url")
    return with_position(chosen, ["entry_pos"], name="ordinal", start=0).select(
        F.col("ordinal").cast("int"), "entry_pos", "url")
