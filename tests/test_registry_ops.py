from pyspark.sql import functions as F

from lampworks import schemas
from lampworks.operators import registry
from lampworks.functions.positions import with_position

LISTING = ("source_pos int, listing_pos long, catalog_name string, item_type string, item_id string, "
           "item_hash string, level string, title string")


def _entries(spark, rows):
    return spark.createDataFrame(rows, schemas.HASH_REGISTRY)


def test_registry_state_last_value_first_place(spark):
    e = _entries(spark, [(1, "h1", "bms", "1"), (2, "h2", "bms", "2"), (3, "h1", "bms", "9")])
    got = {r.item_hash: (r.item_id, r.position) for r in registry.read_registry(e).collect()}
    assert got == {"h1": ("9", 1), "h2": ("2", 2)}


def test_registry_overwrites_listing_ids(spark):
    listings = spark.createDataFrame([(0, 1, "c", "bms", "9", "h1", "1", "t"),
                                      (0, 2, "c", "bms", "0", "h2", "1", "t"),
                                      (0, 3, "c", None, None, None, "1", "t")], LISTING)
    values = registry.registry_values(_entries(spark, [(1, "h1", "course", "4"), (2, "h2", "bms", "22")]))
    got = {r.listing_pos: (r.item_type, r.item_id) for r in registry.resolve_ids(listings, values).collect()}
    assert got == {1: ("course", "4"), 2: ("bms", "22"), 3: (None, None)}


def test_aliases_resolve_to_latest_hash(spark):
    values = registry.registry_values(_entries(spark, [(1, "h1", "bms", "1"), (2, "h2", "bms", "1")]))
    listings = spark.createDataFrame([(0, 1, "c", "bms", None, "h1", "1", "t")], LISTING)
    out = registry.resolve_catalog(listings, values).collect()
    assert [(r.item_type, r.item_id, r.item_hash) for r in out] == [("bms", "1", "h2")]
    groups = registry.alias_groups(values).collect()
    assert [(g.n_hashes, list(g.hashes), g.current_hash) for g in groups] == [(2, ["h1", "h2"], "h2")]


def test_resolve_catalog_is_idempotent_and_keeps_rows(spark, small_dir):
    from lampworks.operators import catalog
    from lampworks.sources.tables import LandedTables
    t = LandedTables(spark, small_dir)
    kept = catalog.union_catalogs(t.catalog_sources, t.catalog_listings)
    values = registry.registry_values(t.hash_registry)
    once = registry.resolve_catalog(kept, values)
    twice = registry.resolve_catalog(once, values)
    assert once.count() == kept.count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    per_key = once.where(F.col("item_type").isNotNull() & F.col("item_id").isNotNull()) \
        .join(registry.invert_registry(values).select("item_type", "item_id"), ["item_type", "item_id"]) \
        .groupBy("item_type", "item_id").agg(F.countDistinct("item_hash").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_merge_right_wins_and_keeps_place(spark):
    left = registry.registry_values(_entries(spark, [(1, "h1", "bms", "1"), (2, "h2", "bms", "2")]))
    right = spark.createDataFrame([("h1", "bms", "7"), ("h0", "bms", "5")], "item_hash string, item_type string, item_id string")
    got = {r.item_hash: (r.item_id, r.position) for r in
           registry.numbered(registry.merge_registries(left, right)).collect()}
    assert got == {"h1": ("7", 1), "h2": ("2", 2), "h0": ("5", 3)}


def test_refresh_never_changes_existing_entries(spark):
    values = registry.registry_values(_entries(spark, [(1, "h1", "bms", "1")]))
    listings = spark.createDataFrame([(0, 1, "c", "bms", "1", "h1", "1", "t"),
                                      (0, 2, "c", None, None, "hB", "1", "t"),
                                      (0, 3, "c", None, None, "hA", "1", "t"),
                                      (0, 4, "c", None, None, "hZ", "1", "t")], LISTING)
    answers = spark.createDataFrame([("h1", "bms", "99", "found"), ("hB", "bms", "2", "found"),
                                     ("hA", "course", "3", "found"), ("hZ", None, None, "unknown")],
                                    "item_hash string, item_type string, item_id string, status string")
    refreshed, misses = registry.refresh_registry(values, listings, answers)
    got = [(r.item_hash, r.item_id, r.position) for r in registry.numbered(refreshed).orderBy("position").collect()]
    assert got == [("h1", "1", 1), ("hA", "3", 2), ("hB", "2", 3)]
    assert [r.item_hash for r in misses.collect()] == ["hZ"]
    # A second refresh with the same answers adds nothing.
    again, _ = registry.refresh_registry(refreshed, listings, answers)
    assert again.count() == refreshed.count()


def test_lookup_answers_parse(spark):
    from lampworks.functions.lookups import parse_answer
    # Made-up lookup responses covering each shape.
    rows = ['["bms", "10024"]', '["course","7"]', "null", "", "[]", '["bms", ', '["bms", 5]',
            '["chart", "1"]', ' [ "bms" , "x\\"y" ] ']
    df = spark.createDataFrame([(r,) for r in rows], "response string")
    got = [tuple(r[0]) for r in df.select(parse_answer("response")).collect()]
    assert got == [("bms", "10024", "found"), ("course", "7", "found"), (None, None, "unknown"),
                   (None, None, "malformed"), (None, None, "malformed"), (None, None, "malformed"),
                   (None, None, "malformed"), (None, None, "malformed"), ("bms", 'x"y', "found")]


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    out = with_position(df, ["k"]).collect()
    assert sorted((r.k, r.position) for r in out) == [(k, k + 1) for k in range(5000)]


def test_lookup_answers_of_any_length(spark):
    from lampworks.functions.lookups import parse_answer
    long_id = "7" * 1_000_000
    rows = spark.createDataFrame([(f'["bms", "{long_id}"]',), (f'["bms", "{long_id}',), ('["bms", "a\\"b"]',)], "r string")
    got = [(x["status"], x["item_id"]) for x, in rows.select(parse_answer("r")).collect()]
    assert got == [("found", long_id), ("malformed", None), ("found", 'a"b')]


def test_rejects_find_the_one_item_with_their_title(spark):
    schema = "listing_pos long, catalog_name string, item_type string, item_id string, title string"
    # Made-up titles.
    resolved = spark.createDataFrame([
        (1, "a", "bms", "1", "Night  Sky"), (2, "b", "bms", "1", " night sky"), (3, "a", "course", "1", "Dawn"),
        (4, "a", "bms", "2", "dawn"), (5, "a", "bms", "3", " "), (6, "a", "bms", "4", None)], schema)
    rejects = spark.createDataFrame([
        (10, "c", None, "7", "NIGHT\n\tSKY "), (11, "c", None, None, "dawn"), (12, "c", "course", None, "dawn"),
        (13, "c", "course", None, "night sky"), (14, "c", None, None, "  "), (15, "c", None, None, None)], schema)
    got = {r.listing_pos: (r.candidates, r.match_type, r.match_id)
           for r in registry.match_titles(rejects, resolved).collect()}
    assert got == {10: (1, "bms", "1"), 11: (2, None, None), 12: (1, "course", "1"), 13: (0, None, None),
                   14: (0, None, None), 15: (0, None, None)}
