"""Exact and near copies against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from lampworks.llm import exact_dedup, simhash
from lampworks.llm.components import components


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5], [3, 3, 3], list(range(0, 2 ** 47, 2 ** 40 + 7)), [2 ** 48 - 1]])
def test_golomb_codes_round_trip(values):
    values = np.array(values, np.int64)
    assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)).tolist() == values.tolist()


def test_copies_equal_grouping_by_text(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = sorted((i, min(ids), len(ids)) for ids in groups.values() for i in ids)
    got = exact_dedup.find_copies(odd_docs, owners=3).select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) == len({r.text_sha256 for r in got})


def test_drop_copies_keeps_columns(odd_docs, no_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.schema == odd_docs.schema and exact_dedup.drop_copies(kept).count() == kept.count()
    assert exact_dedup.drop_copies(no_docs).count() == 0


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(odd_docs):
    for (text,) in odd_docs.select("text").collect():
        assert simhash.fingerprint(text) % (1 << 64) == _plain_fingerprint(text)


def _roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("limit", [40, 512])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, limit):
    """Also where a block is crowded and has to be split again and again."""
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    rnd = random.Random(5)
    prints = {rnd.getrandbits(64) - (1 << 63) for _ in range(30)}
    for _ in range(60):
        value = rnd.choice(sorted(prints)[:2]) % (1 << 64)
        for bit in rnd.sample(range(64), rnd.randint(1, 4)):
            value ^= 1 << bit
        prints.add(value - (1 << 64) if value >> 63 else value)
    prints = sorted(prints)
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    links = [tuple(r) for r in simhash.near_links(df).collect()]
    assert _roots(prints, links) == _roots(prints, close)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    prints = {r.doc_id: _plain_fingerprint(r.text) for r in rows}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = _roots(sorted(prints), close)
    got = simhash.near_copies(odd_docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{p:016x}", want[i]) for i, p in prints.items()}
    assert simhash.drop_near_copies(no_docs).count() == 0
    assert simhash.drop_near_copies(odd_docs).columns == odd_docs.columns


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
