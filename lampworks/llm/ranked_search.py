"""Ranked lexical search by pipelined term partitioning.

Terms belong to owners by how many documents hold them, the rarest first.
The items asked for travel through the owners in bundles.  At each stage the
bundle meets the owner's postings, adds every term's integer contribution to
its sparse document accumulators and moves on with them; the last owner, of
the most frequent terms, selects the best documents.  A stage is a cogroup of
accumulators and postings by bundle and block of documents, so neither a
frequent term nor a large corpus ever meets in one task, and only the
accumulators of rarer terms travel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampworks.llm.storage import read_landed, small_side, written

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

TOP = 20
OWNERS = 3
BUNDLE_ITEMS = 256   # items whose accumulators one task holds at once
BLOCK_DOCUMENTS = 4096  # documents that those accumulators cover
_LENGTH = -1  # in place of a term: the posting gives a document's number of terms


def terms_of(text: Column) -> Column:
    """The terms of a text with repeats: runs of letters and digits of any script, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(TERM), F.lit(0))


def _questions(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item``, ``word``, ``term`` (a number) and ``times`` for every distinct term of every item."""
    asked = (items.where(items[item_col].isNotNull())
             .select(items[item_col].alias("item"), F.explode(terms_of(items[text_col])).alias("word"))
             .groupBy("item", "word").agg(F.count(F.lit(1)).alias("times")))
    words = written(asked.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")),
                    "search-terms")
    return written(asked.join(words, "word"), "search-items")


def _postings(docs: DataFrame, words: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``term`` and ``tf`` for the terms asked for, and every document's length, in one pass."""
    marker = docs.sparkSession.createDataFrame([("", _LENGTH)], "word string, term long")
    found = (docs.where(docs[id_col].isNotNull())
             .select(docs[id_col].alias("doc"), terms_of(docs[text_col]).alias("words")).where(F.size("words") > 0)
             .select("doc", F.size("words").alias("length"), F.explode(F.array_append("words", F.lit(""))).alias("word")))
    amount = F.when(F.col("term") == _LENGTH, F.col("length")).otherwise(1)
    return written(found.join(small_side(written(words.unionByName(marker), "search-terms")), "word")
                   .groupBy("doc", "term").agg(F.sum(amount).alias("tf")), "search-postings")


def _stage(documents: int, total: int, top: int | None):
    """One owner's work on a bundle and a block of documents.

    ``carried`` holds the questions to this owner (``term``, ``times``,
    ``weight``) and the accumulators so far (``doc``, ``score``).  Returns the
    accumulators with this owner's contributions, at the last owner only the
    ``top`` of each item.
    """

    def add(key: tuple, carried: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        asked = carried["score"].to_numpy() < 0
        items, item = np.unique(carried["item"].to_numpy(), return_inverse=True)
        lengths = postings[postings["term"] == _LENGTH]
        docs = np.sort(lengths["doc"].to_numpy())
        scores = np.zeros((len(items), len(docs)), np.int64)
        held = carried[~asked]
        scores[item[~asked], np.searchsorted(docs, held["doc"].to_numpy())] = held["score"].to_numpy()

        length = np.zeros(len(docs), np.int64)
        length[np.searchsorted(docs, lengths["doc"].to_numpy())] = lengths["tf"].to_numpy()
        norm = 100 - 25 + 25 * length * documents // total
        postings = postings.sort_values("term")
        terms, tf = postings["term"].to_numpy(), postings["tf"].to_numpy()
        place = np.searchsorted(docs, postings["doc"].to_numpy())
        part = 1_000_000_000 * tf // (1000 * tf + 12 * norm[place])
        questions = carried[asked]
        wanted = questions["term"].to_numpy()
        starts, ends = np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, side="right")
        factor = (questions["times"] * questions["weight"]).to_numpy()
        for row, start, end, times in zip(item[asked], starts, ends, factor):
            scores[row, place[start:end]] += times * part[start:end]

        if top is None:
            row, column = np.nonzero(scores)
        else:
            best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
            row, column = np.repeat(np.arange(len(items)), best.shape[1]), best.ravel()
            row, column = row[scores[row, column] > 0], column[scores[row, column] > 0]
        return pd.DataFrame({"bundle": key[0], "block": key[1], "item": items[row], "doc": docs[column],
                             "score": scores[row, column]})

    return add


def ranked_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                     text_col: str = "text", top: int = TOP, owners: int = OWNERS) -> DataFrame:
    """For each item the ``top`` documents that match its text best: item, ``rank``, id and ``score``.

    A term counts by how rare it is, how often a document holds it and how
    short the document is, all in integers, so scores are equal on every run;
    equal scores rank by ascending id.  Only documents that share a term
    with the item are returned.  Rows that share an id count as one document,
    or item, with the terms of all; rows without an id are left out, and null
    texts hold no terms.
    """
    spark = docs.sparkSession
    questions = _questions(items, item_col, text_col)
    postings = _postings(docs, questions.select("word", "term").distinct(), id_col, text_col)
    held = written(postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("tf")), "search-held")
    size = held.where(F.col("term") == _LENGTH).first()
    id_types = {"item": questions.schema["item"].dataType.simpleString(), "doc": postings.schema["doc"].dataType.simpleString()}
    result = f"bundle int, block int, item {id_types['item']}, doc {id_types['doc']}, score long"
    documents, total = (size["df"], size["tf"]) if size else (0, 0)

    bundles = -(-questions.select("item").distinct().count() // BUNDLE_ITEMS)
    blocks = -(-documents // BLOCK_DOCUMENTS)
    bundle = F.pmod(F.xxhash64("item"), F.lit(max(1, bundles))).cast("int")
    block = F.pmod(F.xxhash64("doc"), F.lit(max(1, blocks))).cast("int")
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    # An owner holds the terms of one stretch of the logarithm of df.
    owner = F.least(F.floor(F.log("df") / math.log(documents + 2) * owners), F.lit(owners - 1))
    questions = written(questions.join(held.drop("tf"), "term").select(
        bundle.alias("bundle"), "item", "term", "times", weight.alias("weight"), owner.alias("owner")), "search-items")

    carried = spark.createDataFrame([], result)
    for stage in range(owners):
        asked = questions.where(F.col("owner") == stage)
        routes = asked.select("bundle", "term").distinct()
        everywhere = spark.range(bundles).select(F.col("id").cast("int").alias("bundle"), F.lit(_LENGTH).cast("long").alias("term"))
        met = (postings.join(small_side(written(routes.unionByName(everywhere), "search-routes")), "term")
               .select("bundle", block.alias("block"), "doc", "term", "tf"))
        sent = (asked.drop("owner").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))
                .withColumns({"doc": F.lit(0).cast(postings.schema["doc"].dataType), "score": F.lit(-1).cast("long")}))
        # Questions and accumulators travel in one table; a negative score marks a question.
        arriving = sent.unionByName(carried.select("*", *[F.lit(0).cast("long").alias(c) for c in ("term", "times", "weight")]))
        last = stage == owners - 1
        carried = written(arriving.groupBy("bundle", "block").cogroup(met.groupBy("bundle", "block")).applyInPandas(
            _stage(documents, total, top if last else None), result), "search-bundles")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return (carried.withColumn("rank", rank).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_landed(spark, data_dir, "documents").select("doc_id", "text"),
                            read_landed(spark, data_dir, "benchmark").select("item_id", "text"))
