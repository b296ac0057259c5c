"""File sources and sinks: the JSON registry document, published tables and
landed leaderboard pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampworks.functions.csv_text import cell_of, csv_cells
from lampworks.functions.sizing import broadcast_if_small
from lampworks.sources.documents import parse_documents, read_document

_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": None, "emptyValue": ""}


def _csv_reader(spark: SparkSession):
    reader = spark.read.format("csv")
    for key, value in _CSV_OPTIONS.items():
        if value is not None:
            reader = reader.option(key, value)
    return reader


# ---------------------------------------------------------------- registry document

def read_registry_document(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object ``{hash: [type, id], ...}`` as registry entries
    (seq, item_hash, item_type, item_id) in document order.

    ``{}`` and an empty file give no rows; malformed JSON raises.  A hash
    written twice stays as two entries; ``registry_values`` reduces them.
    A JSON document is one task to parse: large registries belong in Parquet
    snapshots.
    """
    return parse_documents(read_document(spark, path))


# ---------------------------------------------------------------- published tables

# Published CSV marks null as \N and the empty string as "", so both survive
# a write and a read.
CSV_NULL = "\\N"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one published table (Parquet by default, or CSV with a header)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").option("escape", '"').option("nullValue", CSV_NULL) \
            .option("emptyValue", '""') \
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
            .csv(path)
    else:
        writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_table``."""
    if fmt == "csv":
        reader = _csv_reader(spark).option("nullValue", CSV_NULL)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- landed pages

def read_ranking_pages(spark: SparkSession, path: str, detail: bool = False,
                       relative_to: str | None = None) -> DataFrame:
    """Landed leaderboard page files (CSV, one per page) as landed-table rows.

    ``path`` is a folder or glob of ``<type>/<id>/page-<n>.csv`` files.  A
    file's name (relative to ``relative_to`` when given) and modification
    time become ``file_name`` and ``landed_at``.  Pages have no multi-line
    values, so large files are split across tasks.  Columns are found by each
    file's own header, whatever their number and order; a file without one, a row longer
    than its header and a number that cannot be read fail the job.
    """
    from lampworks.operators.rankings import DETAIL_PAGE_COLUMNS, PAGE_COLUMNS, normalize_ranking_page

    raw = (spark.read.option("recursiveFileLookup", "true").text(path).where("value <> ''")
           .select(csv_cells(F.col("value")).alias("cells"), F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_modification_time").alias("_modified")))
    is_header = F.coalesce(F.array_contains("cells", "id") & F.array_contains("cells", "name"), F.lit(False))
    headers = raw.where(is_header).select(F.col("_file").alias("_of"), F.col("cells").alias("header")).distinct()
    rows = raw.where(~is_header).join(broadcast_if_small(headers), F.col("_file") == F.col("_of"), "left")
    faults = (F.when(F.col("header").isNull(), F.concat(F.lit("no header in "), F.col("_file")))
              .when(F.col("cells").isNull(), F.concat(F.lit("a malformed row in "), F.col("_file")))
              .when(F.size("cells") > F.size("header"), F.concat(F.lit("a row longer than the header in "), F.col("_file"))))
    checked = F.when(faults.isNotNull(), F.raise_error(faults)).otherwise(F.col("_file"))
    raw = rows.select(*[cell_of(c).alias(c) for c in DETAIL_PAGE_COLUMNS | PAGE_COLUMNS], checked.alias("_file"), "_modified")
    name = F.col("_file")
    if relative_to:
        name = F.regexp_replace(name, "^(file:/*(?=/))?" + re.escape(relative_to.rstrip("/") + "/"), "")
    pages = raw.select("*", name.alias("file_name"), F.col("_modified").cast("timestamp_ntz").alias("landed_at"))
    return normalize_ranking_page(pages, detail)
