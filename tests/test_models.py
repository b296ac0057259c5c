"""Models: the distributed fit reaches the optimum that an independent optimiser
finds, and the level model beats a constant guess on held-out items."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lampworks.operators import rating


def _outcomes(seed=7, players=60, items=25):
    rnd = random.Random(seed)
    skill = {p: rnd.gauss(0, 1.2) for p in range(players)}
    diff = {i: rnd.gauss(0, 1.2) for i in range(items)}
    rows = []
    for p in range(players):
        for i in range(items):
            if rnd.random() < 0.7:
                prob = 1 / (1 + math.exp(-(skill[p] - diff[i])))
                rows.append(("bms", str(i), p, 1.0 if rnd.random() < prob else 0.0))
    return rows, diff


def _optimum(rows, prior=0.1):
    """Maximise the penalised likelihood over all parameters at once, by full Newton steps."""
    items, players = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    i = np.array([items.index(r[1]) for r in rows])
    p = np.array([len(items) + players.index(r[2]) for r in rows])
    y = np.array([r[3] for r in rows])
    n, m = len(items), len(players)
    # Difficulties are drawn to 0 and skills to their mean.
    penalty = prior * np.eye(n + m)
    penalty[n:, n:] -= prior / m
    x = np.zeros(n + m)
    for _ in range(60):
        q = 1 / (1 + np.exp(-(x[p] - x[i])))
        slope, curve = -penalty @ x, penalty.copy()
        np.add.at(slope, p, y - q)
        np.add.at(slope, i, q - y)
        for a, b, sign in ((p, p, 1), (i, i, 1), (p, i, -1), (i, p, -1)):
            np.add.at(curve, (a, b), sign * q * (1 - q))
        x += np.linalg.solve(curve + 1e-12 * np.eye(n + m), slope)
    return dict(zip(items, x[:n])), dict(zip(players, x[n:]))


def test_rasch_fit_reaches_the_optimum(spark):
    rows, true_diff = _outcomes()
    df = spark.createDataFrame(rows, "item_type string, item_id string, player_id long, passed double")
    items, players = rating.fit_rasch(df)
    want_d, want_s = _optimum(rows)
    got_d = {r.item_id: r.difficulty for r in items.collect()}
    got_s = {r.player_id: r.skill for r in players.collect()}
    assert max(abs(got_d[k] - v) for k, v in want_d.items()) < 0.01
    assert max(abs(got_s[k] - v) for k, v in want_s.items()) < 0.01
    predicted = np.mean([1 / (1 + np.exp(got_d[i] - got_s[p])) for _, i, p, _ in rows])
    assert abs(predicted - np.mean([r[3] for r in rows])) < 0.01
    # The estimates order the items like the difficulties that made the data.
    keys = sorted(true_diff)
    corr = np.corrcoef([true_diff[k] for k in keys], [got_d[str(k)] for k in keys])[0, 1]
    assert corr > 0.8


def test_rasch_fit_says_when_it_does_not_settle_and_takes_no_outcomes(spark):
    rows, _ = _outcomes()
    schema = "item_type string, item_id string, player_id long, passed double"
    with pytest.raises(RuntimeError):
        rating.fit_rasch(spark.createDataFrame(rows, schema), max_rounds=1)
    assert [t.count() for t in rating.fit_rasch(spark.createDataFrame([], schema))] == [0, 0]


def test_rating_buckets_keep_all_cores_busy():
    most = rating.BUCKET_PAIRS
    assert [rating.bucket_count(n, 12) for n in (0, 5, 12 * most, 15 * most, 25 * most)] == [12, 12, 12, 24, 36]


def test_level_model_beats_constant_on_held_out_items(spark):
    rnd = random.Random(3)
    best, levels = [], []
    for i in range(120):
        level = rnd.randint(1, 12)
        cat = "A" if i % 2 else "B"
        levels.append(("bms", str(i), cat, ("★" if cat == "A" else "▼") + str(level)))
        for p in range(40):
            skill = rnd.gauss(6, 3)
            clear = 1 if skill < level - 2 else (2 if skill < level else (3 if skill < level + 2 else 5))
            best.append(("bms", str(i), p, clear, 0, 0))
    best_df = spark.createDataFrame(best, "item_type string, item_id string, player_id long, clear int, "
                                          "ex_score long, minbp long")
    lv = spark.createDataFrame(levels, "item_type string, item_id string, catalog_name string, level string")
    feats = rating.item_clear_features(best_df)
    train = lv.where(F.col("item_id").cast("int") % 4 != 0)
    test = lv.where(F.col("item_id").cast("int") % 4 == 0)
    model = rating.fit_level_model(train, feats)
    pred = rating.predict_levels(model, test, feats).collect()
    mean = np.mean([float(x.level[1:]) for x in train.collect()])
    model_err = np.mean([abs(r.predicted_level - r.level_number) for r in pred])
    const_err = np.mean([abs(mean - r.level_number) for r in pred])
    assert model_err < 0.6 * const_err


def test_recommendations_are_the_easiest_items_not_passed(spark):
    rnd = random.Random(3)
    # Items 0 to 29 with ties in difficulty; player 0 passed nothing, player 1 all but two, player 9 has no skill.
    difficulty = {("bms", f"{i:02}"): float(i // 3 * 50) for i in range(30)}
    passed = {1: set(list(difficulty)[2:28]), 2: set(rnd.sample(list(difficulty), 12)), 3: set(difficulty), 9: set()}
    passed[2].add(("bms", "unrated"))
    skills = {0: 0.0, 1: 400.0, 2: -100.0, 3: 10.0}
    got = rating.recommend_next(
        spark.createDataFrame(list(skills.items()), "player_id long, skill double"),
        spark.createDataFrame([(*k, d) for k, d in difficulty.items()], "item_type string, item_id string, difficulty double"),
        spark.createDataFrame([(*k, p) for p, done in passed.items() for k in done],
                              "item_type string, item_id string, player_id long"), n=5).collect()
    want = {}
    for player, skill in skills.items():
        left = sorted((d, k) for k, d in difficulty.items() if k not in passed.get(player, ()))
        for rank, (d, k) in enumerate(left[:5], start=1):
            want[player, rank] = (*k, round(1 / (1 + 10 ** ((d - skill) / 400)), 9))
    assert {(r.player_id, r["rank"]): (r.item_type, r.item_id, round(r.pass_chance, 9)) for r in got} == want
    assert len(got) == len(want)
