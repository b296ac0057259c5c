"""Exact copies of texts, found by exchanging compressed fingerprints.

Every task sorts the fingerprints of a chunk of documents, Golomb-codes the
gaps between them and sends one packet to each owner of a fingerprint range.
An owner decodes its packets and answers each with a bitmap of the
fingerprints that other chunks hold as well.  Only the documents a bitmap (or
their own chunk) marks are shuffled, and their whole texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampworks.llm.storage import read_landed, short_batches, small_side, written

FINGERPRINT_BITS = 48
_CHUNK_BITS = 20  # rows in a chunk, and chunks in a task

_SENT = ("row long, chunk long, owner int, slot int, repeated boolean, "
         "packets array<struct<owner:int,codes:binary>>")


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending non-negative integers as the gaps between them.

    A gap's quotient by ``2**k`` is written in unary and its remainder in k
    bits; the two streams follow each other, after the count and k.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=0)
    k = max(0, int(np.log2(max(1.0, 0.69 * values[-1] / n))))
    ends = np.cumsum((gaps >> k) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8)
    return (np.array([n, k, len(unary)], "<i8").tobytes()
            + np.packbits(unary).tobytes() + np.packbits(rest).tobytes())


def golomb_decode(codes: bytes) -> np.ndarray:
    if not codes:
        return np.empty(0, np.int64)
    n, k, length = (int(x) for x in np.frombuffer(codes, "<i8", 3))
    body = np.frombuffer(codes, np.uint8, offset=24)
    cut = -(-length // 8)
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=length))
    rest = np.unpackbits(body[cut:], count=n * k).reshape(n, k).astype(np.int64)
    gaps = (np.diff(ends, prepend=-1) - 1 << k) + (rest << np.arange(k)).sum(axis=1)
    return np.cumsum(gaps)


def _send(owners: int):
    """Add to each row its place in the exchange, and to a chunk's first row its packets."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(b for b in batches if b.num_rows):
            chunk = (task << _CHUNK_BITS) + number
            prints = np.asarray(batch.column("print"))
            known, slot, times = np.unique(prints, return_inverse=True, return_counts=True)
            owner = known * owners >> FINGERPRINT_BITS
            starts = np.searchsorted(owner, np.arange(owners + 1))
            packets = [{"owner": int(o), "codes": golomb_encode(known[starts[o]:starts[o + 1]])}
                       for o in np.unique(owner)]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("digest"),
                 pa.array((chunk << _CHUNK_BITS) + np.arange(n)), pa.array(np.full(n, chunk)),
                 pa.array(owner[slot].astype(np.int32)),
                 pa.array((slot - starts[owner[slot]]).astype(np.int32)),
                 pa.array(times[slot] > 1),
                 pa.array([packets] + [None] * (n - 1), pa.list_(pa.struct(
                     [("owner", pa.int32()), ("codes", pa.binary())])))],
                names=["doc", "digest", "row", "chunk", "owner", "slot", "repeated", "packets"])

    return send


def _answer(packets: pd.DataFrame) -> pd.DataFrame:
    """One owner's bitmaps: for each chunk, which of its fingerprints others hold too."""
    lists = [golomb_decode(c) for c in packets["codes"]]
    known, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(times[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
    words = [np.packbits(np.pad(x, (0, -len(x) % 64)), bitorder="little").view("<i8") for x in shared]
    out = pd.DataFrame({"chunk": packets["chunk"], "owner": packets["owner"], "bits": words})
    return out[[bool(x.any()) for x in shared]]


def squeezed(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                owners: int | None = None) -> DataFrame:
    """Group the rows whose texts are equal up to white space.

    Returns one row per input row: ``doc`` (a struct of all input columns, so
    no name can clash), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Of each group exactly one row is kept, the one with the
    smallest id; a null id counts as the largest, and of repeated rows with
    the same id any one stays.  Null texts count as empty, and empty texts are
    equal to each other.  ``owners`` is the number of fingerprint ranges, by
    default the session's number of shuffle partitions.
    """
    short_batches(docs)
    spark = docs.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    digest = F.sha2(squeezed(docs[text_col]), 256)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), digest.alias("digest"))
    rows = rows.withColumn(
        "print", F.conv(F.substring("digest", 1, FINGERPRINT_BITS // 4), 16, 10).cast("long"))
    schema = T.StructType([rows.schema["doc"], rows.schema["digest"],
                           *T.StructType.fromDDL(_SENT).fields])
    rows = written(rows.mapInArrow(_send(owners), schema), "copies-sent")

    packets = rows.where("packets IS NOT NULL").select("chunk", F.inline("packets"))
    bitmaps = small_side(written(
        packets.groupBy("owner").applyInPandas(_answer, "chunk long, owner int, bits array<long>"),
        "copies-answers"))
    rows = (rows.join(bitmaps, ["chunk", "owner"], "left")
            .withColumn("suspect", F.expr(
                "repeated OR coalesce(getbit(bits[slot div 64], slot % 64) = 1, false)")))
    alone = rows.where("NOT suspect").select(
        "doc", F.col(f"doc.{id_col}").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))

    suspects = rows.where("suspect").select("doc", "digest", "row")
    rank = F.struct(F.col(f"doc.{id_col}").isNull().alias("no_id"),
                    F.col(f"doc.{id_col}").alias("id"), F.col("row"))
    groups = (suspects.groupBy("digest", squeezed(F.col(f"doc.{text_col}")).alias("same_text"))
              .agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("group_size"))
              .withColumnRenamed("digest", "same_digest"))
    checked = suspects.join(
        groups, (F.col("digest") == F.col("same_digest"))
        & (squeezed(F.col(f"doc.{text_col}")) == F.col("same_text")))
    return alone.unionByName(checked.select(
        "doc", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without further copies of a text, in the columns of ``docs``."""
    return find_copies(docs).where("kept").select("doc.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many there are."""
    docs = read_landed(spark, data_dir, "documents").select("doc_id", "text")
    return find_copies(docs).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
