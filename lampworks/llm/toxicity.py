"""Toxicity of texts: a linear classifier over character n-grams.

A feature is how often an n-gram occurs among a text's n-grams, scaled by the
naive Bayes log-count ratio of toxic to other texts.  Those with the largest
ratios are weighted by logistic regression.  As features are shares, a passage
counts by its part of the text, whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.llm.labels import labelled_sample
from lampworks.llm.language import grams, held_out, letters
from lampworks.llm.storage import read_landed, short_batches, written

ORDER = 4  # an n-gram is a byte and the four before it
BUCKET_BITS = 18
FEATURES = 1_000
TRAINING_TEXTS = 10_000
THRESHOLD = 0.3


def buckets(text: str | None) -> np.ndarray:
    """The hashed n-grams of a text's words; empty without letters."""
    mixed = grams(letters(text), ORDER) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def log_count_ratios(counts: pd.DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket, the log of its share of toxic n-grams over its share of the others."""
    n = np.full((2, 1 << BUCKET_BITS), smoothing)
    np.add.at(n, (counts["toxic"].to_numpy(), counts["bucket"].to_numpy()), counts["n"].to_numpy(float))
    return np.log(n[1] / n[1].sum()) - np.log(n[0] / n[0].sum())


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of a ridge logistic regression, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    guess = np.random.default_rng(0).normal(size=x.shape[1]).astype(x.dtype)
    for _ in range(20):
        guess = x.T @ (x @ (guess / np.linalg.norm(guess)))
    rate = float(1 / (0.25 * np.linalg.norm(guess) / len(x) + penalty))
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        wrong = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y.astype(x.dtype)
        slope = x.T @ wrong / len(x) + penalty * np.append(ahead[:-1], np.zeros(1, x.dtype))
        after = ahead - rate * slope
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights[:-1], float(weights[-1])


class ToxicityModel:
    """Weights per bucket; a text's logit is their mean over its n-grams, plus an offset."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset

    def score(self, text: str | None) -> float:
        at = buckets(text)
        logit = self.offset + (self.weights[at].mean() if len(at) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (``text``, ``toxic`` 0 or 1), a bounded sample.

    With no texts, or texts of one label only, every text scores that label's share.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for toxic, rows in frame.groupby("toxic"):
                bucket, n = np.unique(np.concatenate([buckets(t) for t in rows["text"]]), return_counts=True)
                yield pd.DataFrame({"toxic": toxic, "bucket": bucket, "n": n})

    short_batches(labelled)
    labelled = written(labelled.select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity-sample")
    ratios = log_count_ratios(labelled.mapInPandas(counted, "toxic int, bucket int, n long")
                              .groupBy("toxic", "bucket").agg(F.sum("n").alias("n")).toPandas())
    chosen = np.argsort(-np.abs(ratios), kind="stable")[:FEATURES]
    place = np.full(1 << BUCKET_BITS, -1)
    place[chosen] = np.arange(len(chosen))

    def shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                at = buckets(text)
                found = place[at]
                times = np.bincount(found[found >= 0], minlength=len(chosen))
                rows.append((times / max(1, len(at))).astype("<f4").tobytes())
            yield pd.DataFrame({"toxic": frame["toxic"], "shares": rows})

    rows = labelled.mapInPandas(shares, "toxic int, shares binary").toPandas()
    toxic = rows["toxic"].to_numpy(float)
    weights = np.zeros(1 << BUCKET_BITS)
    if len(set(toxic)) < 2:
        mean = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel(weights, float(np.log(mean / (1 - mean))))
    x = np.frombuffer(b"".join(rows["shares"]), "<f4").reshape(len(rows), -1) * ratios[chosen].astype("f4")
    scale = 1 / max(float(np.sqrt((x * x).sum(axis=1).mean())), 1e-9)
    fitted, offset = fit_logistic(x * np.float32(scale), toxic)
    weights[chosen] = fitted * scale * ratios[chosen]
    return ToxicityModel(weights, offset)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text"):
    """The model's score of each text, as a column; texts without letters score the offset alone."""
    short_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.offset))

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        model = ToxicityModel(*shared.value)
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return scored(docs[text_col])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labelled documents that are not held out."""
    docs = read_landed(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_landed(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", TRAINING_TEXTS))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity_scores(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
