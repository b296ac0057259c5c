"""Best-fit packing of token pieces into sequences of a fixed length.

Pieces are range-sorted by length.  Pieces of one length, and sequences with
one gap, are interchangeable, so the matching sweeps run over lengths with
their counts: from the longest length down, each takes the smallest gap that
holds it, as often as there are pieces and sequences, and the gaps shrink.
There are never more lengths than tokens in a sequence, whatever the number of
documents.  A piece then finds its place by its rank in the sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lampworks.functions.positions import with_position
from lampworks.llm.storage import read_landed, written
from lampworks.llm.tokens import token_pieces

SEQUENCE_LENGTH = 4096


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns rows (first, sequence, offset), ordered by first: the pieces from
    rank ``first`` on, in ascending order of length, go to consecutive
    sequences from ``sequence`` on, each at ``offset``.
    """
    ranks = dict(zip(sorted(counts), np.cumsum([0] + [counts[k] for k in sorted(counts)]).tolist()))
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: (sequence, how many)
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, size = ranks[length], counts[length], length
        while left:
            while size <= capacity and not gaps[size]:
                size += 1
            if size > capacity:
                sequence, many, gap = opened, -(-left // (capacity // length)), capacity
                opened += many
            else:
                (sequence, many), gap = gaps[size].pop(), size
            each = min(left, gap // length)  # pieces of this length that one gap takes
            used = min(many, left // each)
            for i in range(each):
                rows.append((rank, sequence, capacity - gap + i * length))
                rank += used
            left -= used * each
            if gap > each * length:
                gaps[gap - each * length].append((sequence, used))
            if used < many:
                gaps[gap].append((sequence + used, many - used))
            size = length
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    Rows need a positive ``length`` of at most ``capacity``; rows that are
    equal in every column get places of their own.  Sequences are filled
    without holes from offset 0.
    """
    ranked = with_position(pieces, ["length", *[c for c in pieces.columns if c != "length"]], "_rank", start=0)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, sequence, offset = plan.value.T
        for frame in frames:
            rank = frame.pop("_rank").to_numpy()
            row = np.searchsorted(first, rank, side="right") - 1
            yield frame.assign(sequence_id=sequence[row] + rank - first[row], offset=offset[row])

    schema = T.StructType([*pieces.schema.fields, *T.StructType.fromDDL("sequence_id long, offset long").fields])
    return ranked.select(*pieces.columns, "_rank").mapInPandas(place, schema)


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None,
                     capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids`` (little-endian 32-bit)."""
    placed = pack(written(token_pieces(docs, tokenizer_dir, capacity), "pack-pieces"), capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda ids, part: F.concat(ids, part)).alias("ids")))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_dir, SEQUENCE_LENGTH)
    digests = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                      "pack-pieces")
    return pack(digests)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(read_landed(spark, data_dir, "documents"))
