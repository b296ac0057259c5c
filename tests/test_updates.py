"""Changes of the published tables, and a season merged into the standings."""

import os
from collections import Counter

from lampworks import schemas
from lampworks.operators import seasons
from lampworks.plans import dataset, updates
from lampworks.sources.tables import LANDING_TIMES, LandedTables, table_path

PUBLISH = {"level": dataset.publish_level_table, "item": dataset.publish_item_table, "player": dataset.publish_player_table,
           "record": dataset.publish_record_table, "grade": dataset.publish_grade_table}
SINCE = "2019-02-01 00:00:00"


def published(spark, data_dir):
    return {name: Counter(tuple(None if v is None else str(v) for v in r) for r in job(spark, data_dir).collect())
            for name, job in PUBLISH.items()}


def test_changes_lead_from_the_earlier_tables_to_the_later(spark, small_dir, scratch):
    earlier = LandedTables(spark, small_dir, until=SINCE)
    for name in ("catalog_sources", "catalog_listings", "hash_registry", *LANDING_TIMES):
        getattr(earlier, name).write.parquet(table_path(scratch, name))
    before, after = published(spark, scratch), published(spark, small_dir)
    got = updates.publish_changes(spark, small_dir, SINCE, os.path.join(scratch, "out")).collect()
    want = {(name, row, before[name][row], after[name][row]) for name in PUBLISH for row in before[name] | after[name]
            if before[name][row] != after[name][row]}
    assert {w[0] for w in want} == set(PUBLISH)
    assert len(got) == len(want) and {(r.table_name, tuple(r.fields), r.copies_before, r.copies_after) for r in got} == want
    assert updates.publish_changes(spark, small_dir, "2999-01-01 00:00:00", os.path.join(scratch, "later")).count() == 0


def test_a_season_never_lowers_a_clear(spark):
    # Made-up standings and results.
    standings = spark.createDataFrame([("bms", "1", 1, 3), ("bms", "1", 2, None), ("bms", "2", 1, 5), ("bms", "9", 9, 2)],
                                      "item_type string, item_id string, player_id long, clear int")
    season = spark.createDataFrame([("bms", "1", 1, 4), ("bms", "1", 1, 2), ("bms", "1", 2, None), ("bms", "2", 1, 1),
                                    ("bms", "1", 3, None), ("bms", "1", 4, 1), ("bms", "1", 4, None)], schemas.SEASON_RECORDS)
    merged = seasons.merge_season(standings, season)
    assert {tuple(r)[1:] for r in merged.collect()} == {
        ("1", 1, 3, 4, "improved"), ("1", 2, None, None, "unchanged"), ("2", 1, 5, 5, "unchanged"),
        ("1", 3, None, None, "new"), ("1", 4, None, 1, "new"), ("9", 9, 2, 2, None)}
    again = seasons.merge_season(merged.withColumnRenamed("clear_after", "clear"), season)
    assert {r.change for r in again.collect()} == {"unchanged", None}


def test_the_season_job_writes_all_standings(spark, small_dir, scratch):
    changes = updates.merge_season_results(spark, small_dir, scratch)
    standings = spark.read.parquet(os.path.join(scratch, "standings"))
    assert 0 < changes.count() < standings.count() == standings.select(*seasons.STANDING).distinct().count()
