"""URL filters: listed rules first, then a classifier over the words of host and path.

Hosts run words together, so each part of a host is split into the likeliest
words by a unigram model of the words that the pages use.  Multinomial naive
Bayes over those words and the path's learns from the URLs the rules decide
and judges the others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.llm.storage import read_landed, shared, short_batches, written

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
LONGEST_WORD = 20
TOKEN_BUCKETS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAGS = re.compile(r"<[^>]*>")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")

    ordered = sorted({rule for _, rule in rules}, key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def page_words(pages: DataFrame) -> DataFrame:
    """Every ``word`` of the pages, with the times ``n`` that it occurs."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words: Counter[str] = Counter()
            for source in frame["html"]:
                words.update(re.findall(r"[a-z]+", _TAGS.sub(" ", source or "").lower()))
            short = {w: n for w, n in words.items() if len(w) <= LONGEST_WORD}
            if short:
                yield pd.DataFrame({"word": list(short), "n": list(short.values())})

    return (pages.select("html").mapInPandas(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def host_words(hosts: DataFrame, words: DataFrame) -> HostWords:
    """A splitter for the names in ``hosts`` (column ``host``) by the counts of all ``words``.

    It holds the words that occur somewhere in a name; no other can be part of a split.
    """
    names = hosts.select("host").distinct().select(
        F.explode(F.regexp_extract_all("host", F.lit("[a-z]+"), 0)).alias("name")).distinct()
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    parts = starts.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)),
        lambda size: F.substring("name", F.col("start"), size))).alias("word")).distinct()
    total = words.agg(F.sum("n")).first()[0] or 0
    return HostWords({r["word"]: r["n"] for r in words.join(parts, "word").collect()}, total)


class HostWords:
    """Splits names into words by the likeliest path through a unigram model.

    ``total`` is the number of words counted, if ``counts`` holds only some of them.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self._cost = {w: math.log(total / n) for w, n in counts.items()}
        self._unknown = math.log(total * 10)
        self._split: dict[str, list[str]] = {}

    def _word_cost(self, word: str) -> float:
        # An unknown word costs more with each letter, but less than as many unknown letters.
        return self._cost.get(word, self._unknown + 2.5 * len(word))

    def split(self, name: str) -> list[str]:
        """The likeliest words of a run of letters."""
        if name not in self._split:
            best = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                best.append(min((best[start][0] + self._word_cost(name[start:end]), start)
                                for start in range(max(0, end - LONGEST_WORD), end)))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1]:end])
                end = best[end][1]
            self._split[name] = words[::-1]
        return self._split[name]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host and of the path, told apart; numbers as their number of digits."""
        return ([f"h:{w}" for name in re.findall(r"[a-z]+", host) for w in self.split(name)]
                + [f"p:{w}" if not w.isdigit() else f"p:#{len(w)}" for w in re.findall(r"[^\W_]+", path.lower())])


def _buckets(tokens: list[str]) -> list[int]:
    return [crc32(t.encode()) % TOKEN_BUCKETS for t in tokens]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    ``verdict`` is the rule's, or else ``block`` where naive Bayes gives it a
    probability (``score``) above one half.  A null url, or one without
    ``://``, has an empty host and path and is judged by the class shares
    alone.  Unless the rules decide URLs of both kinds, others are allowed.
    """
    short_batches(pages)
    spark = pages.sparkSession
    urls = written(pages.select("page_id", url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path")),
                   "urls")
    words = shared(spark, host_words(urls, written(page_words(pages), "page-words")))
    actions = F.create_map(*[F.lit(x) for action, rule in rules for x in (rule, action)])
    ruled = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("verdict", F.when(F.col("rule").isNotNull(), actions[F.col("rule")]))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splitter = words()
        for frame in frames:
            for verdict, rows in frame.groupby("verdict"):
                found = Counter(b for h, p in zip(rows["host"], rows["path"]) for b in _buckets(splitter.tokens(h, p)))
                found[-1] = len(rows)
                yield pd.DataFrame({"verdict": verdict, "bucket": list(found), "n": list(found.values())})

    counts = (ruled.where("verdict IS NOT NULL").select("host", "path", "verdict")
              .mapInPandas(counted, "verdict string, bucket int, n long")
              .groupBy("verdict", "bucket").agg(F.sum("n").alias("n")).toPandas())
    odds = spark.sparkContext.broadcast(_naive_bayes(counts))

    @pandas_udf("double")
    def blocked(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        splitter, (offset, weights) = words(), odds.value
        for hosts, paths in parts:
            logits = [offset + weights[_buckets(splitter.tokens(h, p))].sum() for h, p in zip(hosts, paths)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))), dtype=float)

    judged = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return (ruled.withColumn("score", blocked("host", "path"))
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score"))


def _naive_bayes(counts: pd.DataFrame) -> tuple[float, np.ndarray]:
    """Log odds of ``block``: those of the class shares, and what each token bucket adds."""
    n = np.ones((2, TOKEN_BUCKETS))
    tokens = counts[counts["bucket"] >= 0]
    np.add.at(n, ((tokens["verdict"] == "block").to_numpy(int), tokens["bucket"].to_numpy()),
              tokens["n"].to_numpy(float))
    rows = counts[counts["bucket"] < 0].set_index("verdict")["n"]
    if not {"allow", "block"} <= set(rows.index):
        return -30.0, np.zeros(TOKEN_BUCKETS)
    share = n / n.sum(axis=1, keepdims=True)
    return float(np.log(rows["block"] / rows["allow"])), np.log(share[1] / share[0])


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed pages to keep by their URL alone."""
    return judge_urls(read_landed(spark, data_dir, "pages"))
