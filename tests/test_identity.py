"""Groups, histories and similar titles and players against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from lampworks.operators import history, identity, runs, titles
from lampworks.operators.similar_sets import signature_count, signatures, similar_pairs
from lampworks.plans import registry
from lampworks.sources.documents import parse_documents


def groups_of(links):
    """Union-find over hashes and items."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for item_hash, *item in links:
        root[find(("hash", item_hash))] = find(tuple(item))
    members = {}
    for node in root:
        members.setdefault(find(node), set()).add(node)
    out = set()
    for item_hash, *item in links:
        group = members[find(tuple(item))]
        items = {n for n in group if n[0] != "hash"}
        out.add((item_hash, *item, *min(items), len(items), len(group) - len(items)))
    return out


def test_chains_and_hubs_are_whole_groups(spark):
    rnd = random.Random(3)
    chain = [(f"c{i // 2}", "bms", f"{(i + 1) // 2:04}") for i in range(300)]
    hub = [("hub", "course", str(i + 1)) for i in range(500)] + [(f"s{i}", "course", "7") for i in range(500)]
    rest = [(f"r{rnd.randrange(200)}", rnd.choice(["bms", "course"]), f"x{rnd.randrange(200)}") for _ in range(180)]
    blank = [("0", "bms", "1"), ("", "bms", "2"), (None, "bms", "3"), ("b", "bms", "0"), ("b", None, "4")]
    rows = chain + hub + rest + rest[:50] + blank
    links = identity.identity_links(spark.createDataFrame(rows, "item_hash string, item_type string, item_id string"))
    got = [tuple(r) for r in identity.identity_groups(links).collect()]
    assert len(got) == len(set(chain + hub + rest)) and set(got) == groups_of(set(chain + hub + rest))
    assert identity.identity_groups(links.limit(0)).count() == 0


def test_a_hash_means_what_the_last_document_said(spark):
    # Made-up documents: a value changes, returns, is repeated, and is missing once.
    documents = [(1, '{"h": ["bms", "1"], "g": ["bms", "5"], "h": ["bms", "2"]}'), (3, '{"h": ["bms", "2"]}'), (4, "{}"),
                 (6, '{"h": ["course", "2"], "g": ["bms", "5"]}'), (9, '{"h": ["bms", "2"], "new": ["bms", "7"]}')]
    entries = parse_documents(spark.createDataFrame(documents, "document_pos long, document string"))
    spans = history.registry_history(entries)
    assert {tuple(r) for r in spans.collect()} == {
        ("h", 1, 6, "bms", "2"), ("h", 6, 9, "course", "2"), ("h", 9, None, "bms", "2"), ("g", 1, None, "bms", "5"),
        ("new", 9, None, "bms", "7")}
    asked = spark.createDataFrame([("h", 0), ("h", 5), ("h", 6), ("h", 99), ("new", 8), (None, 9)], "item_hash string, document_pos long")
    assert {tuple(r) for r in history.items_at(asked, spans).collect()} == {
        ("h", 0, None, None), ("h", 5, "bms", "2"), ("h", 6, "course", "2"), ("h", 99, "bms", "2"), ("new", 8, None, None),
        (None, 9, None, None)}


def test_the_history_of_documents_placed_by_large_numbers(spark):
    # Made-up documents, placed by numbers as large as a time in microseconds.
    first, second = 1_700_000_000_000_000, 1_700_000_000_000_001
    documents = [(second, '{"h": ["bms", "2"]}'), (first, '{"h": ["bms", "0"], "h": ["bms", "1"]}')]
    entries = parse_documents(spark.createDataFrame(documents, "document_pos long, document string"))
    assert {tuple(r) for r in history.registry_history(entries).collect()} == {
        ("h", first, second, "bms", "1"), ("h", second, None, "bms", "2")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_the_history_gives_the_registry_after_each_document(spark, data_root, name):
    spans = registry.registry_history(spark, f"{data_root}/{name}").collect()
    documents = spark.read.parquet(f"{data_root}/{name}/registry_documents.parquet").select("document_pos", "document")
    entries = sorted(parse_documents(documents).collect(), key=lambda r: r.seq)
    state = {}
    for pos in sorted({r.document_pos for r in entries}):
        state |= {r.item_hash: (r.item_type, r.item_id) for r in entries if r.document_pos == pos}
        then = [(s.item_hash, (s.item_type, s.item_id)) for s in spans
                if s.valid_from <= pos and (s.valid_to is None or s.valid_to > pos)]
        assert len(then) == len(state) and dict(then) == state


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_most_similar_titles_equal_all_pairs(spark, least):
    rnd = random.Random(5)
    title = lambda: "".join(rnd.choice("ab é") for _ in range(rnd.choice([1, 2, 3, 5, 8, 12]))) or "x"
    asked = {(title(), rnd.choice([None, "bms"])) for _ in range(120)}
    known = {(title(), rnd.choice([None, "bms"])) for _ in range(150)}

    def cut(t):
        return {t[i:i + 3] for i in range(max(1, len(t) - 2))}

    want = set()
    for t, scope in asked:
        scores = {k: len(cut(t) & cut(k)) / len(cut(t) | cut(k)) for k, s in known if s == scope}
        best = max(scores.values(), default=0)
        want |= {(t, scope, k, v) for k, v in scores.items() if v == best >= least}
    frames = (spark.createDataFrame(list(x), "title string, scope string") for x in (asked, known))
    got = [tuple(r) for r in titles.most_similar_titles(*frames, least).collect()]
    assert len(got) == len(want) and set(got) == want


def test_titles_are_dealt_out_before_they_are_compared(spark):
    frame = spark.createDataFrame([("neon drift", None)], "title string, scope string")
    similar = titles.most_similar_titles(frame, frame, 0.6)
    assert [r.similarity for r in similar.collect()] == [1.0]
    # Both sides of the comparison, whatever their size in bytes.
    joined = similar._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count("RepartitionByExpression [rare") == 2


def test_similar_pairs_are_exact_and_nearly_all_found(spark):
    rnd = random.Random(8)
    sets = {}
    for i in range(400):
        base = sets[rnd.randrange(i)] if i and rnd.random() < 0.5 else set()
        sets[i] = set(rnd.sample(sorted(base), len(base) * rnd.randrange(5, 11) // 10)) | {rnd.randrange(3000) for _ in range(rnd.randrange(30))}
    want = {}
    for a, b in combinations([k for k, v in sets.items() if len(v) >= 20], 2):
        shared = len(sets[a] & sets[b])
        if shared >= 0.4 * (len(sets[a]) + len(sets[b]) - shared):
            want[a, b] = (shared, shared / (len(sets[a]) + len(sets[b]) - shared))
    rows = spark.createDataFrame([(k, str(m)) for k, v in sets.items() for m in v], "player long, item string")
    got = similar_pairs(rows, "player", ["item"], 20, 0.4).collect()
    assert all(want[r.a, r.b] == (r.shared, r.similarity) for r in got)
    assert len(got) == len({(r.a, r.b) for r in got}) >= 0.9 * len(want) > 50


def test_signatures_find_pairs_at_the_bound():
    rng, found = np.random.default_rng(1), 0
    for _ in range(300):
        members = rng.integers(0, 1 << 62, 70)
        a, b = members[:49], members[21:]  # 28 of 70 members in both
        count = signature_count(0.4)
        found += (signatures(a, count) == signatures(b, count)).any()
    assert found >= 270


def test_runs_join_and_part_at_the_gap(spark):
    # Made-up landings; the last row is late and joins two runs.
    rows = [("bms", "1", 1, "x/page-2.csv", "2020-01-01 00:00:00"), ("bms", "1", 1, "x/page-5.csv", "2020-01-01 23:59:59"),
            ("bms", "1", 2, "x/page-5.csv", "2020-01-01 23:59:59"), ("bms", "1", 2, "again", "2020-01-02 23:59:59"),
            ("bms", "1", 3, "x/page-4.csv", "2020-01-04 00:00:00")]
    late = ("bms", "1", 9, "x/page-9.csv", "2020-01-03 12:00:00")

    def got(rows):
        frame = spark.createDataFrame(rows, "item_type string, item_id string, player_id long, file_name string, at string")
        table = runs.collection_runs(frame.withColumn("landed_at", frame["at"].cast("timestamp_ntz")))
        return [tuple(r)[4:] for r in table.orderBy("started_at").collect()]

    assert got(rows) == [(3, 2, 2, 2), (1, 1, 1, None), (1, 1, 1, 0)]
    assert got([*rows, late]) == [(3, 2, 2, 2), (3, 3, 3, 4)]
