"""Location helpers: web-address test and folder-path normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A location whose scheme is http or https, in any letter case.
WEB_SCHEME_PATTERN = r"(?i)^https?:"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_web_location(c: str | Column) -> Column:
    return _col(c).rlike(WEB_SCHEME_PATTERN)


def normalize_path(c: str | Column) -> Column:
    """Normalise an absolute path: drop empty and '.' segments, let '..' remove
    the segment before it ('..' at the root is dropped)."""
    segments = F.split(_col(c), "/")

    def step(acc: Column, seg: Column) -> Column:
        return (F.when((seg == "") | (seg == "."), acc)
                .when(seg == "..",
                      F.when(F.size(acc) == 0, acc).otherwise(F.slice(acc, 1, F.size(acc) - 1)))
                .otherwise(F.concat(acc, F.array(seg))))

    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolve_location(c: str | Column, base: str) -> Column:
    """Web locations unchanged; absolute paths normalised; relative paths
    appended to ``base`` and normalised.  Null stays null."""
    col = _col(c)
    joined = F.when(col.startswith("/"), col).otherwise(F.concat(F.lit(base.rstrip("/") + "/"), col))
    return F.when(col.isNull(), F.lit(None).cast("string")) \
        .when(is_web_location(col), col) \
        .otherwise(normalize_path(joined))
