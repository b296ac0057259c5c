"""The hash registry: content hash -> (item type, item id), and its uses.

A registry document may write one hash twice; the later value wins but the
hash keeps the place of its first entry.  Internally a registry is a table of
``item_hash, item_type, item_id`` plus order columns; the 1-based
``position`` is only numbered when a registry is published, with
``with_position`` (no single-task window).

Listings are joined to the registry by hash and by (type, id).  Rows whose
join key is null can never match, and in an outer join every null key would
land in the same shuffle partition, so those rows bypass the join and are
unioned back unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampworks.functions.blanks import DEFAULT_SENTINELS, is_blank
from lampworks.functions.lookups import FOUND, parse_answer
from lampworks.functions.positions import with_position
from lampworks.functions.sizing import broadcast_if_small, shuffled_side
from lampworks.operators.catalog import normalize_catalog

KEY = ["item_type", "item_id"]
REGISTRY_COLUMNS = ["item_hash", "item_type", "item_id", "position"]


# ---------------------------------------------------------------- registry state

def order_key(group, first, item_hash="item_hash"):
    """Registry order: group 0 (existing entries, by first entry) before group 1
    (added entries, by hash); the hash breaks any remaining tie."""
    def c(x):
        return x if not isinstance(x, str) else F.col(x)
    return F.struct(F.lit(group).cast("int").alias("g") if isinstance(group, int) else c(group).alias("g"),
                    c(first).cast("long").alias("s"), c(item_hash).alias("h"))


def registry_values(entries: DataFrame) -> DataFrame:
    """Registry state without numbering: one row per hash with the value of its
    last entry (largest ``seq``) and ``_order``, placed by its first entry."""
    return entries.groupBy("item_hash").agg(
        F.max_by(F.struct("item_type", "item_id"), F.col("seq")).alias("_v"),
        F.min("seq").alias("_first"),
    ).select("item_hash", "_v.item_type", "_v.item_id", order_key(0, "_first").alias("_order"))


def numbered(registry: DataFrame) -> DataFrame:
    """Publish a registry: number its hashes 1.. in ``_order``."""
    return with_position(registry, ["_order"]).select(*REGISTRY_COLUMNS)


def read_registry(entries: DataFrame) -> DataFrame:
    """The registry state: one row per hash with its value and 1-based position."""
    return numbered(registry_values(entries))


def invert_registry(values: DataFrame) -> DataFrame:
    """(type, id) -> the hash placed last in registry order; aliases collapse."""
    return values.groupBy(*KEY).agg(F.max_by("item_hash", F.col("_order")).alias("item_hash"))


def alias_groups(values: DataFrame) -> DataFrame:
    """Items the registry reaches through two or more hashes, hashes in order."""
    grouped = values.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_order").alias("o"), F.col("item_hash").alias("h"))))
        .alias("_hs"))
    return grouped.where(F.size("_hs") >= 2).select(
        *KEY,
        F.size("_hs").cast("long").alias("n_hashes"),
        F.transform("_hs", lambda s: s["h"]).alias("hashes"),
        F.element_at("_hs", -1)["h"].alias("current_hash"))


# ---------------------------------------------------------------- resolution

def _split(df: DataFrame, keys: list[str]):
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    return df.where(has_key), df.where(~has_key)


def resolve_ids(listings: DataFrame, values: DataFrame) -> DataFrame:
    """Where the hash is registered, the registered type and id overwrite the
    listing's own (the registry wins, even over an id of its own)."""
    reg = values.select("item_hash", F.col("item_type").alias("_rt"),
                        F.col("item_id").alias("_ri"), F.lit(True).alias("_hit"))
    keyed, keyless = _split(listings, ["item_hash"])
    joined = keyed.join(shuffled_side(reg), "item_hash", "left")
    cols = []
    for c in listings.columns:
        if c == "item_type":
            cols.append(F.when(F.col("_hit"), F.col("_rt")).otherwise(F.col(c)).alias(c))
        elif c == "item_id":
            cols.append(F.when(F.col("_hit"), F.col("_ri")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols).unionByName(keyless)


def resolve_hashes(listings: DataFrame, inverse: DataFrame) -> DataFrame:
    """Where (type, id) is registered, the item's latest hash overwrites the
    listing's hash.  Ids compare as exact text."""
    inv = inverse.select(*KEY, F.col("item_hash").alias("_rh"))
    keyed, keyless = _split(listings, KEY)
    joined = keyed.join(shuffled_side(inv), KEY, "left")
    cols = [F.coalesce(F.col("_rh"), F.col(c)).alias(c) if c == "item_hash" else F.col(c)
            for c in listings.columns]
    return joined.select(*cols).unionByName(keyless)


def resolve_catalog(listings: DataFrame, values: DataFrame) -> DataFrame:
    """Ids first, then hashes, so all listings of a registered item share one
    type, id and hash.  Row count is unchanged and a second run changes nothing."""
    return resolve_hashes(resolve_ids(listings, values), invert_registry(values))


def split_unresolved(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with type and id, rejects with a reason: no_type or no_id)."""
    ok, bad = _split(resolved, KEY)
    reason = F.when(F.col("item_type").isNull(), "no_type").otherwise("no_id")
    return ok, bad.withColumn("reason", reason)


def dedupe_resolved(resolved: DataFrame) -> DataFrame:
    """First listing per (type, id) in manifest then file order, nulls forming
    their own group, with no preference for rows with a hash."""
    cols = [c for c in resolved.columns if c not in KEY]
    first = resolved.groupBy(*KEY).agg(
        F.min_by(F.struct(*cols), F.struct("source_pos", "listing_pos")).alias("_r"))
    return first.select(*KEY, *[F.col("_r")[c].alias(c) for c in cols])


def registry_conflicts(listings: DataFrame, values: DataFrame) -> DataFrame:
    """Listings with their own type and id that disagree with the registry."""
    reg = values.select("item_hash", F.col("item_type").alias("registered_type"),
                        F.col("item_id").alias("registered_id"))
    own = listings.where(F.col("item_hash").isNotNull() & F.col("item_type").isNotNull()
                         & F.col("item_id").isNotNull())
    return own.join(reg, "item_hash", "inner").where(
        (F.col("item_type") != F.col("registered_type")) | (F.col("item_id") != F.col("registered_id"))
    ).select("listing_pos", "catalog_name", "item_hash",
             F.col("item_type").alias("listed_type"), F.col("item_id").alias("listed_id"),
             "registered_type", "registered_id")


def plain_title() -> Column:
    """A title for comparison: lower case, blanks and line breaks as one blank; null if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower("title"), r"[ \t\r\n]+", " "))
    return F.when(text != "", text)


def match_titles(rejects: DataFrame, resolved: DataFrame) -> DataFrame:
    """The known item with the title of each reject, if there is just one.

    Known items are those of ``resolved`` with a type and an id; a reject with
    a type of its own is only compared with items of that type.  ``candidates``
    counts the items; rejects without a title have none.
    """
    # Each item stands under its own type and under no type, so one lookup serves every reject.
    known = (_split(resolved, KEY)[0].select(plain_title().alias("_title"), *KEY)
             .where(F.col("_title").isNotNull()).distinct()
             .select("*", F.explode(F.array("item_type", F.lit(None))).alias("_scope"))
             .groupBy("_title", "_scope")
             .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*KEY)).alias("_item")))
    asked = rejects.select("listing_pos", "catalog_name", "title", plain_title().alias("_asked"), "item_type")
    titled, untitled = _split(asked, ["_asked"])
    found = titled.join(known, (F.col("_asked") == F.col("_title")) & F.col("item_type").eqNullSafe(F.col("_scope")),
                        "left").drop("_title", "_scope")
    nothing = untitled.select("*", F.lit(None).cast("long").alias("_n"),
                              F.lit(None).cast("struct<item_type:string,item_id:string>").alias("_item"))
    only = F.when(F.col("_n") == 1, F.col("_item"))
    return found.unionByName(nothing).select(
        "listing_pos", "catalog_name", "title", F.coalesce("_n", F.lit(0)).cast("long").alias("candidates"),
        only["item_type"].alias("match_type"), only["item_id"].alias("match_id"))


# ---------------------------------------------------------------- hash sets

def distinct_hashes(listings: DataFrame, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> DataFrame:
    """Distinct non-blank hashes the listings mention (exact text)."""
    return listings.where(~is_blank("item_hash", list(sentinels))).select("item_hash").distinct()


def unknown_hashes(listings: DataFrame, registered: DataFrame,
                   sentinels: Iterable[str] = DEFAULT_SENTINELS) -> DataFrame:
    """Mentioned hashes the registry does not know: the lookup work list."""
    return distinct_hashes(listings, sentinels).join(
        shuffled_side(registered.select("item_hash")), "item_hash", "left_anti")


def harvest_registry(listings: DataFrame, order: list[str] | None = None,
                     sentinels: Iterable[str] = DEFAULT_SENTINELS) -> DataFrame:
    """Registry values from listings that carry type, id and hash together.

    Per hash: the value of its last row and ``_order``, placed by its first
    row in ``order`` (default: manifest, then file order).
    """
    order = order or ["source_pos", "listing_pos"]
    values = list(sentinels)
    full = listings.where(F.col("item_type").isNotNull() & ~is_blank("item_type", values)
                         & ~is_blank("item_id", values) & ~is_blank("item_hash", values))
    pos = F.struct(*[F.col(c) for c in order])
    return full.groupBy("item_hash").agg(
        F.max_by(F.struct("item_type", "item_id"), pos).alias("_v"),
        F.min(pos).alias("_first"),
    ).select("item_hash", "_v.item_type", "_v.item_id",
             F.struct(F.col("_first").alias("s"), F.col("item_hash").alias("h")).alias("_order"))


# ---------------------------------------------------------------- lookups

def parse_hash_lookups(lookups: DataFrame) -> DataFrame:
    """One answer per hash: the latest lookup (ties to the later landing),
    parsed into type, id and a status of found, unknown or malformed."""
    latest = lookups.groupBy("item_hash").agg(
        F.max_by("response", F.struct("looked_up_at", "lookup_pos")).alias("response"))
    parsed = latest.select("item_hash", parse_answer("response").alias("_a"))
    return parsed.select("item_hash", "_a.item_type", "_a.item_id", "_a.status")


def merge_registries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Upsert ``right`` (item_hash, item_type, item_id) into ``left`` values.

    The right side wins on a shared hash; left hashes keep their place and
    right-only hashes follow, ordered by hash.
    """
    r = right.select("item_hash", F.col("item_type").alias("_rt"), F.col("item_id").alias("_ri"),
                     F.lit(True).alias("_hit"))
    both = left.join(r, "item_hash", "full")
    return both.select(
        "item_hash",
        F.when(F.col("_hit"), F.col("_rt")).otherwise(F.col("item_type")).alias("item_type"),
        F.when(F.col("_hit"), F.col("_ri")).otherwise(F.col("item_id")).alias("item_id"),
        F.coalesce(F.col("_order"), order_key(1, F.lit(None), "item_hash")).alias("_order"))


def refresh_registry(values: DataFrame, listings: DataFrame, answers: DataFrame,
                     sentinels: Iterable[str] = DEFAULT_SENTINELS) -> tuple[DataFrame, DataFrame]:
    """Add answers for mentioned hashes the registry lacks; old entries never change.

    Returns ``(registry values, misses)``: the misses are the unknown hashes
    without a usable (found) answer.  Added hashes follow all old ones, by hash.
    """
    unknown = unknown_hashes(listings, values, sentinels)
    found = answers.where(F.col("status") == FOUND).select("item_hash", "item_type", "item_id")
    added = unknown.join(shuffled_side(found), "item_hash", "inner")
    misses = unknown.join(shuffled_side(found.select("item_hash")), "item_hash", "left_anti")
    old = values.select("item_hash", "item_type", "item_id", "_order")
    new = added.select("item_hash", "item_type", "item_id",
                       order_key(1, F.lit(None), "item_hash").alias("_order"))
    return old.unionByName(new), misses


def bootstrap_registry(index: DataFrame, wide_listings: DataFrame, pattern: str,
                       sentinels: Iterable[str] = DEFAULT_SENTINELS) -> tuple[DataFrame, DataFrame]:
    """Registry values harvested from third-party catalogs picked by url pattern.

    Returns ``(registry values, per-source status)``; a selected
    source with no landed rows is reported ``missing`` and contributes nothing.
    """
    chosen = broadcast_if_small(index.where(F.col("url").contains(pattern))
                                .select("entry_pos", F.col("url").alias("source_url")))
    rows = normalize_catalog(wide_listings).join(chosen, "source_url", "inner")
    counts = rows.groupBy("entry_pos").agg(F.count(F.lit(1)).alias("rows"))
    status = chosen.join(counts, "entry_pos", "left").select(
        "entry_pos", F.col("source_url").alias("url"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("rows") > 0, "loaded").otherwise("missing").alias("status"))
    values = harvest_registry(rows, order=["entry_pos", "listing_pos"], sentinels=sentinels)
    return values, status
