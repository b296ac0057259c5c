"""Balanced shards that keep linked documents together."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from lampworks.llm import sharding


def by_shard(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.shard].append(r)
    return out


@pytest.mark.parametrize("salted", [20, sharding.SALTED_ROWS])
def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch, salted):
    monkeypatch.setattr(sharding, "SALTED_ROWS", salted)
    rnd = random.Random(2)
    # One text makes up a third of all rows, more than any shard may hold.
    texts = ["hot"] * 700 + [f"copy é {rnd.randrange(200)}" for _ in range(600)] + [f"own {i}" for i in range(797)] + [None, "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.shard_documents(docs, shards=8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for shard, rows in by_shard(got).items():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert len(rows) - len(texts) // 8 in (0, 1)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    held = defaultdict(Counter)
    for r in got:
        held[texts[r.doc_id] or ""][r.shard] += 1
    assert len(held.pop("hot")) <= 5
    assert sum(len(shards) > 1 for shards in held.values()) <= 2


def test_documents_gather_over_several_groups(spark):
    # Ten chains of documents, each linked to the next by a group of two.
    chains = [(c * 100 + i + j, c * 1000 + i) for c in range(10) for i in range(9) for j in (0, 1)]
    members = spark.createDataFrame([(row, group, row % 4) for row, group in chains], "row long, group long, shard int")
    shard = {r.row: r.shard for r in sharding.gather(members, [30] * 4).collect()}
    start = sum(r % 4 != (r + 1) % 4 for c in range(10) for r in range(c * 100, c * 100 + 9))
    cut = sum(shard[r] != shard[r + 1] for c in range(10) for r in range(c * 100, c * 100 + 9))
    assert len(shard) == 100 and cut < start / 2


def test_odd_tables(spark, odd_docs, no_docs):
    got = sharding.shard_documents(odd_docs, shards=3).collect()
    assert len(got) == odd_docs.count()
    assert {len(rows) for rows in by_shard(got).values()} <= {len(got) // 3, len(got) // 3 + 1}
    assert len(sharding.shard_documents(odd_docs, shards=1).collect()) == len(got)
    assert len(sharding.shard_documents(odd_docs, shards=50).collect()) == len(got)
    assert sharding.shard_documents(no_docs).count() == 0
