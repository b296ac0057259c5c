"""Ranked search and spelling variants against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lampworks.llm import ranked_search, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, top):
    """Every item's best documents, one pair of texts at a time."""
    terms = {k: Counter(re.findall(ranked_search.TERM, (t or "").translate(LOWER))) for k, t in docs.items()}
    terms = {k: v for k, v in terms.items() if v}
    total, df = sum(v.total() for v in terms.values()), Counter(w for v in terms.values() for w in v)
    out = set()
    for item, text in items.items():
        scores = {}
        for doc, held in terms.items():
            norm = 75 + 25 * held.total() * len(terms) // total
            scores[doc] = sum(
                math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[w] + 1))) * (10**9 * held[w] // (1000 * held[w] + 12 * norm))
                for w in re.findall(ranked_search.TERM, (text or "").translate(LOWER)) if w in held)
        best = sorted(((-s, d) for d, s in scores.items() if s))[:top]
        out |= {(item, i + 1, d, -s) for i, (s, d) in enumerate(best)}
    return out


def test_ranks_equal_brute_force(spark, monkeypatch):
    # Small bundles and blocks, so that items and documents spread over several.
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 4)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 50)
    rnd = random.Random(4)
    words = [f"{w}{i}" for i in range(60) for w in ("Éa", "b", "語")]
    text = lambda n: " ".join(words[int(rnd.paretovariate(0.6)) % len(words)] for _ in range(n))
    docs = {i * 10**15: text(rnd.randrange(40)) for i in range(400)} | {1: None, 2: "", 3: "-- !", 4: "B0 " * 5000}
    items = {i: text(rnd.randrange(12)) for i in range(15)} | {99: None, 98: "unheard"}
    got = ranked_search.ranked_documents(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                         spark.createDataFrame(list(items.items()), "item_id long, text string"), top=7)
    assert {tuple(r) for r in got.collect()} == ranked(docs, items, 7)


def test_search_of_odd_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("x", "the quick fox", 1), (None, "fox", 2), ("y", "word", 3)],
                                  "item_id string, text string, score int")
    got = ranked_search.ranked_documents(odd_docs, items).collect()
    assert {r.item_id for r in got} == {"x", "y"}
    assert all(r.score > 0 for r in got)
    assert [r.rank for r in got if r.item_id == "y"] == list(range(1, 1 + sum(r.item_id == "y" for r in got)))
    assert ranked_search.ranked_documents(no_docs, items).count() == 0
    assert ranked_search.ranked_documents(odd_docs, items.limit(0)).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def variants(counts, ratio=2):
    """Forms and roots by comparing all pairs of words."""
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if counts[f] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("seed", range(20))
def test_a_sorted_list_gives_all_pairs_one_edit_apart(seed):
    rnd = random.Random(seed)
    blocks = [sorted({"".join(rnd.choice("abé") for _ in range(rnd.randrange(7))) for _ in range(rnd.randrange(1, 60))})
              for _ in range(6)]
    words, first = sum(blocks, []), np.concatenate([np.arange(len(b)) == 0 for b in blocks])
    block = np.cumsum(first)
    a, b, common = spelling.one_edit_pairs(words, first)
    want = {(i, j) for i in range(len(words)) for j in range(len(words)) if block[i] == block[j] and one_edit(words[i], words[j])}
    assert len(a) == len(want) and set(zip(a.tolist(), b.tolist())) == want
    for i, j, shared in zip(a, b, common):
        assert words[i][:shared] == words[j][:shared] and words[i][shared:shared + 1] != words[j][shared:shared + 1]


@pytest.mark.parametrize("block_words", [3, spelling.BLOCK_WORDS])
def test_variants_equal_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "_SCANNED", 50)
    rnd = random.Random(7)
    counts = {"".join(rnd.choice("abcß") for _ in range(rnd.randint(3, 8))): int(3 * rnd.paretovariate(0.7)) for _ in range(900)}
    counts |= {"a" * 3000: 5, "a" * 3001: 50}
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == variants(counts)


def test_words_of_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([("Über über ÜBER, house's houses",), (None,), ("house\nHOUSE houses Houses",)], "text string")
    assert {tuple(r) for r in spelling.count_words(docs, min_count=2).collect()} == {("house", 3), ("houses", 3)}
    assert spelling.text_spelling_variants(odd_docs).where("word = 'quick'").count() == 1
    assert spelling.text_spelling_variants(no_docs).count() == 0
