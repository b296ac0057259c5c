"""The hash registry as JSON documents: ``{"<hash>": ["<type>", "<id>"], ...}``."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.functions.positions import with_position
from lampworks.functions.sizing import broadcast_if_small
from lampworks.session import checkpoint_root

# The parser travels with the job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents come before entries in registry order; one document holds fewer entries than this.
_ENTRIES = 1 << 32


def document_entries(text: str) -> list[tuple[str, str, str]]:
    """(hash, type, id) of every entry in the order written, keys written twice included.

    Blank text holds no entries.  Anything but a JSON object whose values are
    arrays of two strings raises ValueError.
    """
    if not text.strip():
        return []
    # Objects become tuples of pairs, which tells them from arrays and keeps repeated keys.
    document = json.loads(text, object_pairs_hook=tuple)
    if not isinstance(document, tuple):
        raise ValueError("a registry document is not a JSON object")
    for key, value in document:
        if not (isinstance(value, list) and len(value) == 2 and all(isinstance(v, str) for v in value)):
            raise ValueError(f"the registry value of {key} is not two strings")
    return [(key, *value) for key, value in document]


def parse_documents(documents: DataFrame) -> DataFrame:
    """Registry entries (seq, item_hash, item_type, item_id) of ``document_pos, document``, which keep their ``document_pos``.

    ``seq`` follows the documents' positions and then the order within each.
    Positions may be any whole numbers, so the documents are numbered first.
    A null document counts as empty; a malformed one fails the job.
    """
    documents = documents.select(F.col("document_pos").cast("long").alias("document_pos"), "document")
    numbers = with_position(documents.select("document_pos").distinct(), ["document_pos"], "number", start=0)

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for place, text, number in frame.itertuples(index=False):
                entries = pd.DataFrame(document_entries(text or ""), columns=["item_hash", "item_type", "item_id"])
                entries.insert(0, "seq", number * _ENTRIES + entries.index.to_numpy("int64"))
                entries["document_pos"] = place
                yield entries

    return documents.join(broadcast_if_small(numbers), "document_pos").mapInPandas(
        parse, "seq long, item_hash string, item_type string, item_id string, document_pos long")


def write_document(registry: DataFrame, path: str) -> None:
    """Write a numbered registry as one JSON object, entries by ``position``, to a new folder.

    A document is one file, so one task writes it; that task sorts on disk and
    streams one line per entry, whatever the size of the registry.
    """
    key = F.regexp_extract(F.to_json(F.array("item_hash")), r"(?s)^\[(.*)\]$", 1)
    entry = F.concat(F.when(F.col("position") > 1, ",").otherwise(""), key, F.lit(": "),
                     F.to_json(F.array("item_type", "item_id")))
    braces = registry.sparkSession.createDataFrame([(0, "{"), ((1 << 63) - 1, "}")], "position long, value string")
    (registry.select("position", entry.alias("value")).unionByName(braces)
     .repartition(1).sortWithinPartitions("position").select("value").write.text(path))


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """A document file as ``document_pos`` (0) and ``document``."""
    return spark.read.text(path, wholetext=True).select(F.lit(0).alias("document_pos"), F.col("value").alias("document"))


def read_written_document(spark: SparkSession, path: str) -> DataFrame:
    """Registry entries (seq, item_hash, item_type, item_id) of a document that ``write_document`` wrote.

    It holds one entry a line, so its lines are read by as many tasks as the
    file has blocks.  ``seq`` follows the order of the lines: where the line's
    block starts in the file, plus the line's place in it.
    """
    checkpoint_root(spark)
    lines = (spark.read.text(path).select("value", F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("id"))
             .where("value NOT IN ('{', '}')").checkpoint(eager=True))
    starts = lines.groupBy("block").agg(F.min("id").alias("first"))  # one row for each block of the file
    entry = F.from_json(F.concat(F.lit("{"), F.regexp_replace("value", "^,", ""), F.lit("}")),
                        "map<string,array<string>>", {"mode": "FAILFAST"})
    return (lines.join(F.broadcast(starts), "block")
            .select((F.col("block") + F.col("id") - F.col("first")).alias("seq"), F.explode(entry).alias("item_hash", "item"))
            .select("seq", "item_hash", F.col("item")[0].alias("item_type"), F.col("item")[1].alias("item_id")))
