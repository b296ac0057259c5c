"""Language, toxicity and quality: held-out accuracy and exact counts."""

import collections
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lampworks.llm import language, quality, toxicity


def _texts(n, seed=2):
    """Made-up texts of two languages; every fifth is insulting."""
    rnd = random.Random(seed)
    words = {"aa": "tolo mira pesa luno kata".split(), "bb": "schnurz krach brumm stolz pfeif".split()}
    for i in range(n):
        lang = "ab"[i % 2] * 2
        text = rnd.choices(words[lang], k=rnd.randint(20, 60))
        if i % 5 == 0:
            text[::10] = ["nitwit"] * len(text[::10])
        yield i, " ".join(text), lang, int(i % 5 == 0)


def test_code_lengths_are_those_of_the_context_trees():
    data = language.letters("abab abba")
    gram, n = np.unique(language.grams(data), return_counts=True)
    trees = language.ContextTrees.fit(pd.DataFrame({"lang": "x", "gram": gram.astype("int64"), "n": n}))
    counts = [collections.Counter() for _ in range(4)]
    padded = b"   " + data
    for i in range(3, len(padded)):
        for k in range(4):
            counts[k][padded[i - k:i + 1]] += 1

    def bits(context, byte):
        if len(context) == 0 and not counts[0][byte]:
            total = sum(counts[0].values())
            return np.log2((total + len(counts[0])) / len(counts[0])) + 8
        after = {g[-1:]: c for g, c in counts[len(context)].items() if g[:-1] == context}
        total = sum(after.values()) + len(after)
        if byte in after:
            return np.log2(total / after[byte])
        return (np.log2(total / len(after)) if after else 0) + bits(context[1:], byte)

    text = language.letters("abba zab")
    padded = b"   " + text
    want = sum(bits(padded[i - 3:i], padded[i:i + 1]) for i in range(3, len(padded)))
    assert abs(language.LanguageCoder(trees).text_bits(text)[0] - want) < 1e-3


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(list(_texts(200)), "doc_id long, text string, lang string, toxic int")
    found = docs.select("lang", language.language_udf(docs)("text").alias("f")).collect()
    assert all(r.lang == r.f.lang_pred and 0.5 < r.f.score <= 1 for r in found)
    odd = odd_docs.select("text", language.language_udf(odd_docs)("text")["lang_pred"].alias("p")).collect()
    assert all((r.p == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in odd)
    assert language.in_known_language(odd_docs).columns == odd_docs.columns
    assert language.in_known_language(no_docs).count() == 0


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_given_languages_stay(odd_docs, label):
    kept = language.in_known_language(odd_docs.withColumn("lang", F.lit(label).cast("string"))).select("text").collect()
    want = [r.text for r in odd_docs.select("text").collect() if re.search(r"[^\W\d_]", r.text or "")]
    assert sorted(r.text for r in kept) == sorted(want) and want


def test_toxic_texts_score_high(spark, odd_docs):
    schema = "doc_id long, text string, lang string, toxic int"
    model = toxicity.fit_toxicity(spark.createDataFrame(list(_texts(300)), schema))
    scores = [(toxic, model.score(text)) for _, text, _, toxic in _texts(100, seed=9)]
    assert all((score >= toxicity.THRESHOLD) == bool(toxic) for toxic, score in scores)
    assert all(0 <= r.s <= 1 for r in odd_docs.select(toxicity.toxicity_scores(odd_docs, model).alias("s")).collect())
    none = toxicity.fit_toxicity(spark.createDataFrame([], schema))
    assert none.score("anything") < 0.01 and none.score(None) < 0.01


def test_statistics_equal_plain_counting(odd_docs):
    rnd = random.Random(4)
    texts = [t for t, in odd_docs.select("text").collect()] + [
        "".join(rnd.choice("ab #\n\t") for _ in range(80)) for _ in range(300)]
    for text in texts:
        plain = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", plain)
        windows = collections.defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in plain.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.text_statistics(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", plain)),
            len(lines) - len(set(lines)), len(repeated))


def test_trees_learn_and_respect_directions():
    rnd = np.random.default_rng(0)
    x = rnd.random((3000, 3))
    y = ((x[:, 0] < 0.5) ^ (rnd.random(3000) < 0.05)).astype(float)
    trees = quality.fit_boosted_trees(x, y, np.array([-1, 0, -1]), trees=30)
    assert ((trees.score(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.97
    for feature in (0, 2):
        line = np.full((200, 3), 0.4)
        line[:, feature] = np.linspace(0, 1, 200)
        assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.when(F.col("doc_id") < 9, 1).alias("quality"))
    rows = quality.quality_verdicts(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)
    assert quality.quality_verdicts(no_docs, labels.limit(0)).count() == 0


def test_number_signs_are_no_letters():
    assert language.letters("²³ ½ _ 7") == b"" and language.letters("x² Ab") == " x² ab ".encode()
