"""Streaming jobs: a planned stop and a restart give the same final tables as
one batch run, and no row is taken twice."""

import os
from collections import Counter

import pytest
from pyspark.sql.types import StructType

import compare
from lampworks.plans import oracle
from lampworks.sources.tables import LandedTables, table_path
from lampworks.streaming import consensus, grades, ingest, snapshots
from lampworks.streaming.sources import read_stream, stream_location


@pytest.fixture(scope="module")
def landing(spark, data_root, tmp_path_factory):
    """A copy of the small tables whose leaderboard tables are split into
    several files, so the streams see files arrive in several batches."""
    src = os.path.join(data_root, "sf0.001")
    dst = str(tmp_path_factory.mktemp("landing"))
    t = LandedTables(spark, src)
    for name in ("catalog_sources", "catalog_listings", "hash_registry", "hash_lookups"):
        getattr(t, name).write.parquet(table_path(dst, name))
    for name, parts in (("ranking_rows", 5), ("ranking_detail_rows", 3)):
        getattr(t, name).repartition(parts, "file_name").write.parquet(table_path(dst, name))
    return dst


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_single_files_are_watched_in_any_storage(spark, data_root):
    mounted = "fs.viewfs.mounttable.landed.link./in"
    spark.sparkContext._jsc.hadoopConfiguration().set(mounted, f"file://{os.path.abspath(data_root)}")
    rows = read_stream(spark, "viewfs://landed/in/sf0.001", "ranking_rows")
    assert rows.isStreaming
    path = "viewfs://landed/in/sf0.001/ranking_rows.parquet"
    assert stream_location(spark, path) == "viewfs://landed/in/sf0.001/[r]anking_rows.parquet"


def test_ingest_survives_stop_and_restart(spark, landing, scratch):
    table_dir, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    ingest.run_ingest(spark, landing, table_dir, ckpt, max_files_per_trigger=1, stop_after_batches=2)
    partial = spark.read.parquet(table_dir).count()
    ingest.run_ingest(spark, landing, table_dir, ckpt, max_files_per_trigger=1)
    ingest.run_ingest(spark, landing, table_dir, ckpt)  # nothing new: adds nothing
    got = spark.read.parquet(table_dir).select(*ingest.COLUMNS)
    want = compare.duck_rows(oracle.load("ingest_rankings"), landing)
    assert 0 < partial < got.count()
    assert compare.diff(compare.spark_rows(got), want) == ""


def test_upserts_rewrite_only_touched_buckets(spark, scratch):
    def change(rows, batch_id):
        snapshots.upsert(spark, scratch, spark.createDataFrame(rows, schema), ["k"], batch_id)

    schema = StructType.fromDDL("k long, v string")
    change([(k, "old") for k in range(500)], 0)
    before = snapshots.bucket_folders(spark, scratch)
    want = Counter({(k, "new" if k == 7 else "old"): 1 for k in range(500)})
    for _ in range(2):  # a replayed batch changes nothing
        change([(7, "new")], 1)
        after = snapshots.bucket_folders(spark, scratch)
        assert after.keys() == before.keys() and sum(after[b] != before[b] for b in before) == 1
        assert _rows(snapshots.latest(spark, scratch, schema)) == want
    change([], 2)
    assert _rows(snapshots.latest(spark, scratch, schema)) == want
    for batch_id, value in ((3, "first"), (4, "second")):
        change([(None, value)], batch_id)
    assert _rows(snapshots.latest(spark, scratch, schema)) == want + Counter([(None, "second")])


def test_buckets_grow_with_their_table(spark, scratch):
    schema = StructType.fromDDL("k long, v string")
    want, counts = {}, []
    for batch_id, value in enumerate("abcc"):
        rows = {k: value for k in range(40 * batch_id, 40 * batch_id + 100)}
        want |= rows
        for _ in range(2):  # a replayed batch takes the same number of buckets
            snapshots.upsert(spark, scratch, spark.createDataFrame(list(rows.items()), schema), ["k"], batch_id, bucket_bytes=500)
        counts.append(snapshots.layout(spark, scratch)[0])
        assert _rows(snapshots.latest(spark, scratch, schema)) == Counter(want.items())
    assert counts[0] == snapshots.FIRST_BUCKETS < counts[-1] and counts == sorted(counts)
    assert len(os.listdir(scratch)) == len(counts)


def test_note_consensus_survives_restart(spark, landing, scratch):
    consensus.run_note_consensus(spark, landing, scratch, max_files_per_trigger=1, stop_after_batches=2)
    consensus.run_note_consensus(spark, landing, scratch, max_files_per_trigger=2)
    got = snapshots.latest(spark, os.path.join(scratch, "consensus"), consensus.RESULT_SCHEMA)
    want = compare.duck_rows(oracle.load("consensus_note_counts"), landing)
    assert compare.diff(compare.spark_rows(got), want) == ""
