"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes long.  A byte
is coded under the longest context that has been followed by it; every shorter
step costs the escape probability of the context it leaves.  The statistics
are frozen after training, and a text is in the language that codes it in the
fewest bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.llm.storage import read_landed, shared, short_batches, small_side, written

ORDER = 3
# Labelled texts per language that the context trees are counted on.
TRAINING_TEXTS = 1_000
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SLOT_BITS = 20
_SLICE = 1 << 17  # bytes of a text that are coded at once


def letters(text: str | None) -> bytes:
    """The lower-case words of a text between single blanks; empty if it has no letters."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def grams(data: bytes, order: int = ORDER) -> np.ndarray:
    """For every byte, itself (lowest 8 bits) with the ``order`` bytes before it, padded with blanks."""
    padded = np.frombuffer(b" " * order + data, np.uint8).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for i in range(order + 1):
        out = out << np.uint64(8) | padded[i:i + len(data)]
    return out


@dataclass
class ContextTrees:
    """Frozen context statistics of several languages, as code lengths in bits."""

    languages: list[str]
    seen: list[np.ndarray]  # per order, the sorted grams of any language
    bits: list[np.ndarray]  # per order, gram x language: code length without escapes, or inf
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]  # per order, context x language: cost of leaving it, 0 if unseen

    @classmethod
    def fit(cls, counts: pd.DataFrame, order: int = ORDER) -> ContextTrees:
        """From the times ``n`` that each full-order ``gram`` occurs in each ``lang``."""
        languages = sorted(counts["lang"].unique())
        where = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
        full, n = counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy(float)
        trees = cls(languages, [], [], [], [])
        for k in range(order + 1):
            seen, at = np.unique(full & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            times = np.zeros((len(seen), len(languages)))
            np.add.at(times, (at, where), n)
            contexts, above = np.unique(seen >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, above, times)
            np.add.at(kinds, above, times > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                trees.bits.append(np.log2((total + kinds)[above] / times))
                trees.escapes.append(np.where(total > 0, np.log2((total + kinds) / kinds), 0.0))
            trees.seen.append(seen)
            trees.contexts.append(contexts)
        return trees

    def code_lengths(self, full: np.ndarray) -> np.ndarray:
        """Bits that each gram's last byte takes in each language."""
        cost = np.zeros((len(full), len(self.languages)))
        open_ = np.ones(cost.shape, bool)
        for k in reversed(range(len(self.seen))):
            gram = full & np.uint64((1 << 8 * (k + 1)) - 1)
            bits = _looked_up(self.seen[k], self.bits[k], gram, np.inf)
            found = open_ & np.isfinite(bits)
            cost[found] += bits[found]
            open_ &= ~found
            cost += open_ * _looked_up(self.contexts[k], self.escapes[k], gram >> np.uint64(8), 0.0)
        return cost + open_ * 8.0


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], default)


class LanguageCoder:
    """Codes whole texts, with the code lengths of known grams ready in a hash table."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        known = trees.seen[-1]
        self._keys = np.full(1 << _SLOT_BITS, ~np.uint64(0))
        self._keys[self._slots(known)] = known
        self._costs = np.zeros((1 << _SLOT_BITS, len(trees.languages)), np.float32)
        kept = self._keys != ~np.uint64(0)
        self._costs[kept] = trees.code_lengths(self._keys[kept])

    @staticmethod
    def _slots(full: np.ndarray) -> np.ndarray:
        return (full * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def text_bits(self, data: bytes) -> np.ndarray:
        """Code length of a text in every language."""
        total = np.zeros(len(self.trees.languages))
        order = len(self.trees.seen) - 1
        for at in range(0, len(data), _SLICE):
            full = grams(data[max(0, at - order):at + _SLICE], order)[min(at, order):]
            slots = self._slots(full)
            known = self._keys[slots] == full
            total += self._costs[slots[known]].sum(0, np.float64)
            rare, times = np.unique(full[~known], return_counts=True)
            if len(rare):
                total += times @ self.trees.code_lengths(rare)
        return total

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and its probability against the others; (UNKNOWN, 0.0) without letters."""
        data = letters(text)
        if not data:
            return UNKNOWN, 0.0
        bits = self.text_bits(data)
        best = int(bits.argmin())
        return self.trees.languages[best], float(1 / np.exp2(np.minimum(0, bits[best] - bits)).sum())


def count_contexts(labelled: DataFrame, order: int = ORDER, texts: int = TRAINING_TEXTS) -> pd.DataFrame:
    """Times that each gram occurs in each language's training texts.

    ``labelled`` has ``id``, ``text`` and ``lang``.  At most ``texts`` whole
    texts of each language are counted, drawn by a hash of the id.
    """
    # A hash thins large languages out before their ids meet in one task, and
    # the texts stay where they lie.
    draw = F.xxhash64("id")
    ids = labelled.select("id", "lang")
    sizes = ids.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    thinned = ids.join(F.broadcast(sizes), "lang").where(
        F.pmod(draw, F.lit(1 << 30)).cast("double") * F.col("_size") < F.lit(float(2 * texts << 30)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "id"))
    drawn = thinned.withColumn("_rank", rank).where(F.col("_rank") <= texts).select(F.col("id").alias("_drawn")).distinct()
    sample = labelled.join(small_side(written(drawn, "language-sample")), F.col("id") == F.col("_drawn"))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                gram, n = np.unique(np.concatenate([grams(letters(t), order) for t in rows["text"]]),
                                    return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    return (sample.select("lang", "text").mapInPandas(counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def held_out(key):
    """Documents set aside for measuring: a quarter, by the CRC-32 of the id as text."""
    return F.crc32(key.cast("string")) % 4 == 2


def learned_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> ContextTrees | None:
    """The context trees of the documents that are not held out and whose language is given; None without any."""
    given = ~held_out(docs[id_col]) & (docs[lang_col] != UNKNOWN)
    counts = count_contexts(docs.where(given).select(
        docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].alias("lang")))
    return ContextTrees.fit(counts) if len(counts) else None


def language_udf(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"):
    """A column function from text to ``struct<lang_pred, score>``, trained on ``docs``.

    Only documents that are not held out and whose language is given are
    learned from.  With none of them every text is ``und``.
    """
    short_batches(docs)
    return _identifier(docs.sparkSession, learned_trees(docs, id_col, text_col, lang_col))


def _identifier(spark: SparkSession, learned: ContextTrees | None):
    trees = shared(spark, learned)

    @pandas_udf("lang_pred string, score double")
    def identified(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = trees()
        coder = LanguageCoder(known) if known else None
        for texts in parts:
            found = [coder.identify(t) if coder else (UNKNOWN, 0.0) for t in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return identified


def in_known_language(docs: DataFrame) -> DataFrame:
    """Drop the documents whose text is in no language: null, or without letters.

    Where no document's language is given, every text with letters stays.
    """
    @pandas_udf("boolean")
    def has_letters(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(letters(t)) for t in texts], dtype=bool)

    short_batches(docs)
    learned = learned_trees(docs)
    if learned is None:
        return docs.where(has_letters(docs["text"]))
    return docs.where(_identifier(docs.sparkSession, learned)(docs["text"])["lang_pred"] != UNKNOWN)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_landed(spark, data_dir, "documents")
    found = language_udf(docs)("text")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.*"))
