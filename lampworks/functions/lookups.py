"""Parsing of landed hash-lookup answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lampworks.functions.blanks import ITEM_TYPES

# A JSON array of exactly two strings, e.g. ["bms", "10024"], any JSON spacing.
# Possessive: a string of any length is matched without going back over it.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
PAIR_PATTERN = r"^\s*\[\s*" + _JSON_STRING + r"\s*,\s*" + _JSON_STRING + r"\s*\]\s*$"
# The JSON literal null: the lookup service did not know the hash.
NULL_PATTERN = r"^\s*null\s*$"

FOUND, UNKNOWN, MALFORMED = "found", "unknown", "malformed"


def parse_answer(response: str | Column) -> Column:
    """Struct (item_type, item_id, status) for one lookup answer.

    Found: a two-string array whose first string is a known item type; the id
    is the decoded JSON string.  Unknown: JSON null.  Anything else is
    malformed.  Type and id are null unless found.
    """
    col = F.col(response) if isinstance(response, str) else response
    is_pair = F.coalesce(col.rlike(PAIR_PATTERN), F.lit(False))
    decoded = F.from_json(F.when(is_pair, col), "array<string>")
    first, second = decoded.getItem(0), decoded.getItem(1)
    found = is_pair & F.coalesce(first.isin(list(ITEM_TYPES)), F.lit(False))
    status = (F.when(found, F.lit(FOUND))
              .when(F.coalesce(col.rlike(NULL_PATTERN), F.lit(False)), F.lit(UNKNOWN))
              .otherwise(F.lit(MALFORMED)))
    return F.struct(F.when(found, first).alias("item_type"),
                    F.when(found, second).alias("item_id"),
                    status.alias("status"))
