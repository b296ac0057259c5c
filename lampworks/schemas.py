"""Declared schemas of the input tables and of the published outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_SOURCES = struct(("source_pos", I), ("catalog_name", S), ("path", S), ("is_ladder", B))

CATALOG_LISTINGS = struct(
    ("listing_pos", L), ("path", S), ("item_type", S), ("item_id", S),
    ("item_hash", S), ("level", S), ("title", S))

HASH_REGISTRY = struct(("seq", L), ("item_hash", S), ("item_type", S), ("item_id", S))

HASH_LOOKUPS = struct(("lookup_pos", L), ("item_hash", S), ("response", S), ("looked_up_at", TS))

RANKING_ROWS = struct(
    ("file_name", S), ("item_type", S), ("item_id", S), ("player_id", L),
    ("player_name", S), ("clear", I), ("pg", L), ("gr", L), ("minbp", L),
    ("num_notes", L), ("landed_at", TS))

RANKING_DETAIL_ROWS = struct(
    ("file_name", S), ("item_type", S), ("item_id", S), ("player_id", L),
    ("player_name", S), ("clear_label", S), ("pg", L), ("gr", L), ("minbp", L),
    ("max_score", L), ("landed_at", TS))

SOURCE_INDEX = struct(("entry_pos", I), ("url", S), ("name", S), ("symbol", S), ("tag", S))

WIDE_LISTINGS = struct(
    ("listing_pos", L), ("source_url", S), ("bmsid", S), ("md5", S), ("level", S),
    ("title", S), ("artist", S), ("url", S), ("url_diff", S), ("name_diff", S),
    ("comment", S))

SEASON_RECORDS = struct(("item_type", S), ("item_id", S), ("player_id", L), ("clear", I))

REGISTRY_DOCUMENTS = struct(("document_pos", L), ("file_name", S), ("document", S))

# Conformed leaderboard rows: both fetch routes in one layout.
RECORD_COLUMNS = ["item_type", "item_id", "player_id", "player_name", "clear",
                  "pg", "gr", "minbp", "num_notes"]

# Registry state: one entry per hash, with its place in registry order.
REGISTRY = struct(("item_hash", S), ("item_type", S), ("item_id", S), ("position", L))

# Published tables.
LEVEL = struct(("item_type", S), ("item_id", S), ("catalog_name", S), ("level", S))
ITEM = struct(("item_type", S), ("item_id", S), ("item_hash", S), ("title", S), ("num_notes", L))
PLAYER = struct(("player_id", L), ("name", S))
RECORD = struct(("item_type", S), ("item_id", S), ("player_id", L), ("clear", I),
                ("pg", L), ("gr", L), ("minbp", L))
GRADE = struct(("player_id", L), ("ladder_name", S), ("grade", I))
REJECTS = struct(("listing_pos", L), ("catalog_name", S), ("item_type", S), ("item_id", S),
                 ("item_hash", S), ("reason", S))
MISSES = struct(("item_hash", S),)
