"""Quality rules: gradient-boosted trees over statistics of whole texts.

The trees are trained on labelled documents and flattened into numpy arrays of
nodes, so a batch of documents walks all trees level by level.  Features that
only ever speak against a text (repeats, symbols) are constrained: more of
them never raises a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.llm.labels import labelled_sample
from lampworks.llm.storage import read_landed, short_batches, written

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
WINDOW = 5
TRAINING_TEXTS = 20_000
KEEP_FROM = 0.5

# Model features, and how the score may move with each: -1 never up, 0 freely.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
    "same_word_runs": -1, "capitals": -1, "digits": 0, "exclamations": -1, "stops": 0,
    "distinct_words": 0, "words_per_line": 0,
}
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(codes: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more."""
    if len(codes) <= window:
        return 0
    known = codes
    for i in range(1, window):
        # Numbers for the sequences of i + 1 words, from those of i words and the next word.
        known = np.unique(known[:-1] * (int(codes.max()) + 1) + codes[i:], return_inverse=True)[1]
    twice = np.bincount(known)[known] > 1
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(twice), 1)
    np.add.at(edges, np.flatnonzero(twice) + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: str | None) -> tuple:
    """The counts of ``_COUNTS`` and the values of ``FEATURES``; null as a text without words."""
    text = text or ""
    data = text.encode()
    words = data.split()
    if not words:
        return (0, 0, sum(map(text.count, SYMBOLS)), 0, 0, *[0.0] * len(FEATURES))
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    repeats, copies, n = repeated_words(codes), len(lines) - len(set(lines)), len(words)
    signs = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
    return (n, chars, symbols, copies, repeats,
            np.log(n), chars / n, symbols / n, copies / len(lines), repeats / n,
            float((codes[1:] == codes[:-1]).sum()) / n, signs[65:91].sum() / chars, signs[48:58].sum() / chars,
            signs[33] / n, signs[46] / n, len(numbers) / n ** 0.8, np.log(n / len(lines)))


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays (tree x node); node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray  # go right above it
    value: np.ndarray  # of the leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 80, depth: int = 3,
                      rate: float = 0.15, penalty: float = 1.0, bins: int = 64) -> BoostedTrees:
    """Second-order boosting of the logistic loss over quantile bins.

    Where ``direction`` is -1 or 1, a split is allowed only if its sides' values
    are in that order, and the subtrees below it are held to their side of the
    value halfway between.
    """
    inner, (n, width) = 2 ** depth - 1, x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    out = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                       np.zeros((trees, inner + 1)), base)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, np.maximum(p * (1 - p), 1e-6)
        members, bounds = {0: np.arange(n)}, {0: (-np.inf, np.inf)}
        for node in range(inner):
            rows, (low, high) = members.pop(node), bounds[node]
            best = (1e-6, 0, None, 0.0)
            g, h = slope[rows].sum(), curve[rows].sum()
            for f in range(width) if len(rows) > 1 else ():
                size = len(edges[f]) + 1
                gl = np.cumsum(np.bincount(binned[rows, f], slope[rows], size))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, f], curve[rows], size))[:-1]
                left = np.clip(-gl / (hl + penalty), low, high)
                right = np.clip(-(g - gl) / (h - hl + penalty), low, high)
                whole = np.clip(-g / (h + penalty), low, high)
                loss = lambda g, h, w: g * w + (h + penalty) * w * w / 2
                gain = loss(g, h, whole) - loss(gl, hl, left) - loss(g - gl, h - hl, right)
                gain[(hl < 1) | (h - hl < 1) | ((right - left) * direction[f] < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, k, (left[k] + right[k]) / 2)
            _, f, k, middle = best
            goes_right = binned[rows, f] > k if k is not None else np.zeros(len(rows), bool)
            if k is not None:
                out.feature[t, node], out.threshold[t, node] = f, edges[f][k]
            members[2 * node + 1], members[2 * node + 2] = rows[~goes_right], rows[goes_right]
            sides = [(low, high), (low, high)]
            if k is not None and direction[f]:
                sides = [(low, middle), (middle, high)][::int(direction[f])]
            bounds[2 * node + 1], bounds[2 * node + 2] = sides
        for leaf, rows in members.items():
            value = np.clip(-slope[rows].sum() / (curve[rows].sum() + penalty), *bounds[leaf]) if len(rows) else 0.0
            out.value[t, leaf - inner] = rate * value
            total[rows] += rate * value
    return out


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, the exact counts and the array ``features`` of its whole text."""
    @pandas_udf(", ".join(f"{c} long" for c in _COUNTS) + ", features array<double>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = [text_statistics(t) for t in texts]
        return pd.DataFrame([(*r[:len(_COUNTS)], list(map(float, r[len(_COUNTS):]))) for r in rows],
                            columns=[*_COUNTS, "features"])

    short_batches(docs)
    return docs.select(docs[id_col].alias("doc_id"), measured(docs[text_col]).alias("s")).select("doc_id", "s.*")


def quality_verdicts(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Counts, ``base_failed``, ``score`` and ``kept`` of every document.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    five-word windows.  The others are kept if the trees, trained on at most
    ``training_texts`` labelled documents, give them ``KEEP_FROM`` or more.
    Without labels every document that passes the base rules is kept.
    """
    measured = written(document_statistics(docs), "quality-statistics")
    sample = labelled_sample(measured.select("doc_id", "features"), labels, "quality", training_texts).toPandas()
    trees = None
    if len(sample):
        trees = fit_boosted_trees(np.array(sample["features"].tolist()), sample["quality"].to_numpy(float),
                                  np.array(list(FEATURES.values())))
    shared = docs.sparkSession.sparkContext.broadcast(trees and vars(trees))

    @pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = BoostedTrees(**shared.value) if shared.value else None
        for features in parts:
            yield pd.Series(model.score(np.array(features.tolist())) if model and len(features)
                            else np.ones(len(features)))

    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.select("doc_id", *_COUNTS, base_failed.alias("base_failed"), scored("features").alias("score"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= KEEP_FROM)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on."""
    return quality_verdicts(read_landed(spark, data_dir, "documents"), read_landed(spark, data_dir, "labels"))
