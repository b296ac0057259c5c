"""Near copies of texts by SimHash fingerprints.

A fingerprint is 64 bits wide; two texts link when few of its bits differ.
By the pigeonhole principle, fingerprints that differ in at most d bits agree
on at least b - d of b blocks of bits, so joining on every choice of b - d
blocks finds each such pair.  A block value that very many fingerprints share
is split by the same rule applied to the bits it leaves open, so no task ever
compares an unbounded group and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.llm.components import components
from lampworks.llm.storage import read_landed, short_batches, written

BLOCKS = 6
HASH_SEED = 42
# Fingerprints compared with each other at once; a larger group is split first.
GROUP_LIMIT = 512


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are separated by ASCII white space, A-Z is lower-cased, repeated
    shingles count each time.  A text of fewer words is one shingle; without
    words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[:-shingle + 1 or None], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())],
                      np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
        axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _split_masks(mask: int, distance: int) -> list[int]:
    """The masks that fix, beside ``mask``, each choice of BLOCKS - distance blocks of its open bits."""
    open_bits = [b for b in range(64) if not mask >> b & 1]
    blocks = [sum(1 << b for b in part.tolist()) for part in np.array_split(open_bits, BLOCKS)]
    return [mask | sum(chosen) for chosen in combinations(blocks, BLOCKS - distance)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _linker(distance: int):
    @pandas_udf("array<struct<a:long,b:long>>")
    def links(groups: pd.Series) -> pd.Series:
        """For each group, links that connect what pairs within the distance connect."""
        out = []
        for group in groups:
            prints = np.sort(group)
            near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= distance
            label = np.arange(len(prints))
            while True:
                lower = np.where(near, label[None, :], len(prints)).min(axis=1)
                if (lower == label).all():
                    break
                label = lower
            moved = np.flatnonzero(label != np.arange(len(prints)))
            out.append([{"a": int(a), "b": int(b)} for a, b in zip(prints[moved], prints[label[moved]])])
        return pd.Series(out)

    return links


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``print``).

    Their connected components are those of all pairs that differ in at most
    ``distance`` bits.
    """
    spark = prints.sparkSession
    masks, level, links = [0], 0, None
    rows = prints.select("print", F.lit(0).cast("long").alias("mask"))
    while True:
        children = [(_signed(m), _signed(c)) for m in masks for c in _split_masks(m, distance)]
        table = spark.createDataFrame(children, "mask long, child long")
        keyed = (rows.join(F.broadcast(table), "mask")
                 .select("print", F.col("child").alias("mask"),
                         F.col("print").bitwiseAND(F.col("child")).alias("block")))
        sizes = keyed.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        keyed = written(keyed.join(sizes, ["mask", "block"]), "simhash-blocks")
        near = (keyed.where(F.col("size") <= GROUP_LIMIT)
                .groupBy("mask", "block").agg(F.collect_list("print").alias("group"))
                .select(F.inline(_linker(distance)("group"))))
        links = near if links is None else links.unionByName(near)
        rows = keyed.where(F.col("size") > GROUP_LIMIT).select("print", "mask")
        masks = sorted({r["mask"] for r in rows.select("mask").distinct().collect()})
        if not masks:
            return links.distinct()
        masks = [m % (1 << 64) for m in masks]
        level += 1


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per document its ``fingerprint`` and the ``component_id`` of its near copies.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits, the document's own included.  Null texts and
    texts without words have fingerprint 0 and link like any other.  Rows that
    repeat an id keep a row each; null ids are ignored as component ids.
    """
    @pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    short_batches(docs)
    marked = written(docs.select(docs[id_col].alias("id"), printed(docs[text_col]).alias("print")),
                     "simhash-prints")
    prints = written(marked.groupBy("print").agg(F.min("id").alias("first")), "simhash-distinct")
    roots = components(near_links(prints, distance))
    joined = (prints.join(roots, prints["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "root").select("print", "component_id")
    return (marked.join(named, "print")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep of each group of near copies the document with the smallest id."""
    extra = near_copies(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(extra.distinct(), docs["doc_id"] == F.col("_dropped"), "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read_landed(spark, data_dir, "documents").select("doc_id", "text"))
