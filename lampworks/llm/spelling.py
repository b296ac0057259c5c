"""Spelling variants: words one edit apart, each led to its most frequent form.

Two words one edit apart agree before and after the edit.  Words that share
all letters outside one stretch of positions meet in a block, once for each
stretch.  A block is scanned as a sorted list: words that follow each other
share a prefix, and the band of the edit matrix that belongs to a prefix is
computed once for all words that start with it.  A stretch of the list whose
shared prefix is more than one edit away from a word is skipped for it.  All
words of a task take these steps together, one letter at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampworks.llm.storage import small_side, written

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

STRETCHES = 4        # into which the positions of a word are cut
BLOCK_WORDS = 4096   # a larger block is cut into shorter stretches
_SCANNED = 1 << 16   # words that a task scans together
_PAD = 4             # zeros behind each word
_FAR = 9
_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters, A-Z lower-cased, that is long and frequent enough."""
    text = F.translate(docs[text_col], _UPPER, _LOWER)
    return (docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
            .where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _shared_prefixes(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; 0 for the first of a block."""
    shared = np.zeros(len(starts), np.int64)
    alive, depth = np.flatnonzero(~first), 0
    while len(alive):
        alive = alive[(lengths[alive] > depth) & (codes[starts[alive] + depth] == codes[starts[alive - 1] + depth])]
        depth += 1
        shared[alive] = depth
    return shared


def one_edit_pairs(words: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ordered pairs of words of one block that are exactly one edit apart.

    ``words`` are sorted within blocks, without repeats, and ``first`` marks the first of each
    block.  Returns the places of both words and how many letters they share in front.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer(("\0" * _PAD).join(["", *words, ""]).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths + _PAD) - lengths
    shared = _shared_prefixes(codes, starts, lengths, first)

    # Every letter behind the shared prefix opens a range: the words from here on that start alike.
    owner = np.repeat(np.arange(len(words)), lengths - shared)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(lengths - shared) - lengths, lengths - shared)
    order = np.argsort(depth, kind="stable")
    owner, cuts = owner[order], np.searchsorted(depth[order], np.arange(depth.max(initial=0) + 2))

    here = np.flatnonzero(first)  # the word that opens each range of the current depth
    word = np.arange(len(words))
    at = np.cumsum(first) - 1
    # The band: distances between the range's prefix and the word's prefixes one shorter, as long, one longer.
    low, same, high = (np.full(len(words), x, np.int8) for x in (_FAR, 0, 1))
    common = np.zeros(len(words), np.int64)
    found = []
    for d in range(len(cuts)):
        ends = lengths[here[at]] == d
        gap = lengths[word] - d
        apart = np.select([gap == -1, gap == 0, gap == 1], [low, same, high], _FAR)
        hit = ends & (apart == 1)
        found.append((word[hit], here[at[hit]], common[hit]))
        if d + 1 == len(cuts) or not len(word):
            break
        below = owner[cuts[d]:cuts[d + 1]]
        bounds = np.searchsorted(below, np.append(here, len(words)))
        count = bounds[at + 1] - bounds[at]
        parent = np.repeat(np.arange(len(word)), count)
        at = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + bounds[at][parent]
        here, word, common = below, word[parent], common[parent]
        letter, own = codes[starts[here[at]] + d], starts[word] + d
        equal = letter == codes[own]
        low_ = np.minimum(low[parent] + (letter != codes[own - 1]), same[parent] + 1)
        same_ = np.minimum(np.minimum(same[parent] + ~equal, high[parent] + 1), low_ + 1)
        high_ = np.minimum(high[parent] + (letter != codes[own + 1]), same_ + 1)
        common = common + (equal & (common == d))
        near = np.flatnonzero(np.minimum(np.minimum(low_, same_), high_) <= 1)
        word, at, common = word[near], at[near], common[near]
        low, same, high = (x[near].astype(np.int8) for x in (low_, same_, high_))
    return tuple(np.concatenate(x) for x in zip(*found))


def _scan(table: pd.DataFrame) -> pd.DataFrame:
    """Per word of the sorted blocks: its near words in this stretch, and the most frequent of them."""
    first = np.diff(table["block"], prepend=0) != 0
    first[:1] = True
    in_company = ~(first & np.append(first[1:], True))
    table, first = table[in_company].reset_index(drop=True), first[in_company]
    words, n = table["word"].to_numpy(), table["n"].to_numpy()
    a, b, common = one_edit_pairs(words.tolist(), first)
    lengths = table["word"].str.len().to_numpy(np.int64)
    start, end, whole = (table[c].to_numpy()[a] for c in ("start", "end", "whole"))
    # A pair may share more than one stretch; it counts where the edit can lie furthest back.
    here = (common >= start) & (common < end) & (np.maximum(lengths[a], lengths[b]) == whole)
    a, b = a[here], b[here]
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    at = np.flatnonzero(np.diff(a, prepend=-1))
    return pd.DataFrame({"word": words[a[at]], "n_near": np.diff(np.append(at, len(a))),
                         "form": words[b[at]], "form_n": n[b[at]]})


def _scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan whole blocks as they arrive in order, some ten thousand words at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch.to_pandas())
        if sum(map(len, held)) >= _SCANNED:
            table = pd.concat(held, ignore_index=True)
            last = int(np.searchsorted(table["block"], table["block"].iloc[-1]))
            held = [table[last:]]
            yield pa.RecordBatch.from_pandas(_scan(table[:last]), _FOUND, preserve_index=False)
    if held:
        yield pa.RecordBatch.from_pandas(_scan(pd.concat(held, ignore_index=True)), _FOUND, preserve_index=False)


def _blocks(rows: DataFrame) -> DataFrame:
    """Cut the open stretch of each row, and name the block of words equal outside each part."""
    part, width = F.col("part"), F.col("end") - F.col("start")
    cut = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(STRETCHES - 1)))).select(
        "word", "n", "whole", (F.col("start") + F.floor(width * part / STRETCHES)).cast("int").alias("start"),
        (F.col("start") + F.floor(width * (part + 1) / STRETCHES)).cast("int").alias("end")).where("start < end")
    head = F.expr("left(word, start)")
    tail = F.expr("substring(word, end + 1 - whole + length(word))")
    return cut.withColumn("block", F.xxhash64("whole", "start", "end", head, tail))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with others one edit away: ``n_near``, and the most frequent of them with its count.

    ``words`` holds distinct ``word`` and their count ``n``.  Equally frequent
    near words rank by code points.
    """
    # A word meets those as long or shorter at its own length, and longer ones at theirs.
    rows = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("whole"),
                        F.lit(0).alias("start")).withColumn("end", F.col("whole"))
    found = None
    while True:
        rows = _blocks(rows)
        crowded = written(rows.where("end - start > 1").groupBy("block").agg(F.count(F.lit(1)).alias("size"))
                          .where(F.col("size") > BLOCK_WORDS).select("block"), "spelling-crowded")
        any_crowded = not crowded.isEmpty()
        open_rows = rows.join(small_side(crowded), "block", "left_anti") if any_crowded else rows
        scanned = (open_rows.repartition("block").sortWithinPartitions("block", "word")
                   .mapInArrow(_scan_all, "word string, n_near long, form string, form_n long"))
        found = scanned if found is None else found.unionByName(scanned)
        if not any_crowded:
            break
        rows = written(rows.join(small_side(crowded), "block", "left_semi").drop("block"), "spelling-crowded")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last form reached from ``form`` to form.

    Every round doubles the steps taken, and counts at least double with each
    step, so a handful of rounds reaches every end.
    """
    current = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not current.where("moved").isEmpty():
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        current = written(current.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return current.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Group spelling variants among distinct words (``word``) with their counts (``n``).

    A word's ``form`` is the most frequent word one inserted, deleted or
    replaced letter away, if it is at least ``ratio`` times as frequent.
    ``root`` follows the forms to the last one, and is the word itself where
    there is none.  ``n_near`` counts the words one edit away.  Letters are
    compared exactly; null words are left out.
    """
    words = written(words.where("word IS NOT NULL").select("word", "n"), "spelling-words")
    variant = F.col("form_n") >= ratio * F.col("n")
    known = written(words.join(near_words(words), "word", "left").select(
        "word", F.when(variant, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of the texts; null texts hold no words."""
    return spelling_variants(count_words(docs))
