import pytest
from pyspark.sql import functions as F

from lampworks import schemas
from lampworks.operators import marts, rankings


def _rows(spark, rows):
    # Made-up leaderboard rows; columns as in the landed hash-route table.
    full = [(f"landing/hash/2020-01-01/{t}/{i}/page-000000.csv", t, i, p, n, c, pg, gr, bp, notes, None)
            for (t, i, p, n, c, pg, gr, bp, notes) in rows]
    return spark.createDataFrame(full, schemas.RANKING_ROWS)


def _detail(spark, rows):
    full = [(f"landing/detail/2020-01-01/{t}/{i}/page-000000.csv", t, i, p, n, lab, pg, gr, bp, ms, None)
            for (t, i, p, n, lab, pg, gr, bp, ms) in rows]
    return spark.createDataFrame(full, schemas.RANKING_DETAIL_ROWS)


def test_detail_route_clear_and_notes(spark):
    detail = _detail(spark, [("bms", "1", 1, "a", "NO PLAY", 1, 1, 1, 2001),
                             ("bms", "1", 2, "b", "CLEAR", 1, 1, 1, 2000),
                             ("bms", "1", 3, "c", "PERFECT", 1, 1, 1, 3),
                             ("bms", "1", 4, "d", None, 1, 1, 1, 0),
                             ("bms", "1", 5, "e", "clear", 1, 1, 1, 1)])
    out = rankings.conform_rankings(_rows(spark, []), detail).orderBy("player_id").collect()
    assert [(r.clear, r.num_notes) for r in out] == [(1, 1000), (3, 1000), (5, 1), (1, 0), (1, 0)]


def test_tied_votes_go_to_smallest(spark):
    rows = _rows(spark, [("bms", "1", 1, "b", 3, 1, 1, 1, 10), ("bms", "1", 2, "a", 3, 1, 1, 1, 9),
                         ("bms", "1", 1, None, 3, 1, 1, 1, None), ("bms", "1", 3, None, 3, 1, 1, 1, None),
                         ("bms", "2", 1, None, 3, 1, 1, 1, None)])
    conformed = rankings.conform_rankings(rows, _detail(spark, []))
    notes = {r.item_id: r.num_notes for r in rankings.consensus_note_counts(conformed).collect()}
    assert notes == {"1": 9, "2": None}
    ties = {r.item_id: (list(r.winners), r.votes) for r in rankings.consensus_ties_all(conformed).collect()}
    assert ties == {"1": ([9, 10], 1), "2": ([], 0)}
    names = {r.player_id: r.name for r in rankings.consensus_player_names(conformed).collect()}
    assert names == {1: "b", 2: "a", 3: None}


def test_grades_need_a_pass_and_compare_as_numbers(spark):
    records = spark.createDataFrame(
        [("bms", "9", 1, 3), ("bms", "10", 1, 5), ("bms", "11", 1, 2), ("bms", "12", 2, 3)],
        "item_type string, item_id string, player_id long, clear int")
    levels = spark.createDataFrame(
        [("bms", "9", "L", "9"), ("bms", "10", "L", "10"), ("bms", "11", "L", "11"), ("bms", "12", "L", "7"),
         ("bms", "10", "Other", "★12")], "item_type string, item_id string, catalog_name string, level string")
    ladder = marts.ladder_levels(levels.where("catalog_name = 'L'"))
    got = {(r.player_id, r.ladder_name): r.grade for r in marts.ladder_grades(records, ladder).collect()}
    assert got == {(1, "L"): 10, (2, "L"): 7}


def test_no_ladder_gives_empty_table(spark):
    records = spark.createDataFrame([("bms", "1", 1, 5)], "item_type string, item_id string, player_id long, clear int")
    levels = spark.createDataFrame([], "item_type string, item_id string, catalog_name string, level string")
    out = marts.ladder_grades(records, marts.ladder_levels(levels))
    assert out.columns == ["player_id", "ladder_name", "grade"] and out.count() == 0


def test_passed_non_integer_ladder_level_fails(spark):
    records = spark.createDataFrame([("bms", "1", 1, 4), ("bms", "2", 1, 1)],
                                    "item_type string, item_id string, player_id long, clear int")
    levels = spark.createDataFrame([("bms", "1", "L", "10.5"), ("bms", "2", "L", "x")],
                                   "item_type string, item_id string, catalog_name string, level string")
    with pytest.raises(Exception, match="not an integer"):
        marts.ladder_grades(records, marts.ladder_levels(levels)).collect()
    # A level nobody passed does not matter.
    ok = marts.ladder_grades(records.where("item_id = '2'"), marts.ladder_levels(levels))
    assert ok.count() == 0


def test_survivor_prefers_a_hash(spark):
    resolved = spark.createDataFrame(
        [(0, 1, "c", "bms", "1", None, "1", "A"), (0, 2, "c", "bms", "1", "h", "1", "B"),
         (1, 0, "d", "bms", "1", "h", "1", "C")],
        "source_pos int, listing_pos long, catalog_name string, item_type string, item_id string, "
        "item_hash string, level string, title string")
    assert [r.title for r in marts.build_items(resolved).collect()] == ["B"]


def test_unplayed_item_in_levels_not_items(spark):
    items = spark.createDataFrame([("bms", "1", "h1", "t1"), ("bms", "2", None, "t2")],
                                  "item_type string, item_id string, item_hash string, title string")
    landed = spark.createDataFrame([("bms", "1")], "item_type string, item_id string")
    votes = spark.createDataFrame([("bms", "1", 500)], "item_type string, item_id string, num_notes long")
    assert marts.attach_note_counts(items, votes, "inner").count() == 1
    plan = marts.plan_collection(items, landed).collect()
    assert [(r.item_id, r.route, r.param, r.value) for r in plan] == [("2", "id", "bmsid", "2")]


def test_catalog_overlap_matches_pairwise_count(spark):
    levels = spark.createDataFrame(
        [("bms", str(i), c, "1") for i in range(30) for c in ("A", "B", "C") if (i + ord(c)) % 3 != 0],
        "item_type string, item_id string, catalog_name string, level string")
    got = {(r.catalog_a, r.catalog_b): (r.shared, round(r.jaccard, 9)) for r in marts.catalog_overlap(levels).collect()}
    sets = {}
    for r in levels.collect():
        sets.setdefault(r.catalog_name, set()).add(r.item_id)
    want = {}
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b]:
                s = len(sets[a] & sets[b])
                want[(a, b)] = (s, round(s / len(sets[a] | sets[b]), 9))
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from lampworks.sources.tables import LandedTables
    t = LandedTables(spark, small_dir)
    a = rankings.consensus_note_counts(rankings.conform_rankings(t.ranking_rows, t.ranking_detail_rows))
    b = rankings.consensus_note_counts(rankings.conform_rankings(t.ranking_rows.repartition(17),
                                                                 t.ranking_detail_rows.repartition(3)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_approximate_counts_and_quantiles_stay_within_bounds(spark, small_dir):
    import compare
    from lampworks.plans import dataset, leaderboard
    est = {r.catalog_name: (r.players_est, r.records) for r in
           dataset.approx_players_per_catalog(spark, small_dir).collect()}
    build = dataset.LeaderboardBuild(spark, small_dir)
    exact = {r.catalog_name: (r.n, r.records) for r in
             build.records.join(build.levels.select("item_type", "item_id", "catalog_name").distinct(),
                                ["item_type", "item_id"])
             .groupBy("catalog_name").agg(F.countDistinct("player_id").alias("n"),
                                          F.count(F.lit(1)).alias("records")).collect()}
    assert est.keys() == exact.keys()
    for name, (n_est, rec) in est.items():
        assert abs(n_est - exact[name][0]) <= 0.05 * exact[name][0]
        assert rec == exact[name][1]
    q = leaderboard.approx_score_rate_quantiles(spark, small_dir, min_players=20).collect()
    rates = leaderboard._best_rates(spark, small_dir)
    for r in q:
        vals = sorted(x.rate for x in rates.where((F.col("item_type") == r.item_type)
                                                  & (F.col("item_id") == r.item_id)).collect())
        n = len(vals)
        assert n == r.players
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
