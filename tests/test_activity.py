"""Ranges of daily summaries against exact counts over the landed rows."""

import datetime as dt

from lampworks.operators import activity, rankings
from lampworks.plans import leaderboard
from lampworks.sources.tables import LandedTables


def test_any_range_merges_daily_summaries(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    months = leaderboard.monthly_activity(spark, data_dir, scratch).collect()
    daily = spark.read.parquet(f"{scratch}/daily")
    tables = LandedTables(spark, data_dir)
    rows = [r for r in rankings.conform_rankings(tables.ranking_rows, tables.ranking_detail_rows, keep=["landed_at"])
            .select("item_type", "player_id", "clear", "landed_at").collect() if r.clear is not None]

    def check(got, start, end):
        mine = [r for r in rows if start <= r.landed_at.date() < end and got.item_type in (None, r.item_type)]
        players = len({r.player_id for r in mine})
        assert got.plays == len(mine) and abs(got.pass_share - sum(r.clear >= 3 for r in mine) / len(mine)) < 1e-12
        assert abs(got.players - players) <= max(1, 0.05 * players)

    assert sum(m.plays for m in months if m.item_type is None) == len(rows)
    for m in months[:12]:
        check(m, m.month, (m.month + dt.timedelta(days=32)).replace(day=1))
    start, end = dt.date(2019, 3, 15), dt.date(2020, 2, 3)
    merged = activity.activity_of(daily.where((daily.day >= start) & (daily.day < end))).collect()
    assert {m.item_type for m in merged} == {None, "bms", "course"}
    for m in merged:
        check(m, start, end)
