import csv
import glob
import os

import pytest

from lampworks import schemas
from lampworks.operators import registry
from lampworks.plans import catalogs
from lampworks.sources import catalog_files, documents, files, published


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_catalog_text_round_trips(spark, scratch):
    # Made-up catalog rows with awkward text.
    csv = ('type,lr2_id,lr2_hash,level,title\n'
           'bms,007,h1,★1,NA\n'
           'course,12,h2,▼0-,"  padded  "\n'
           'bms,13,,?,"quote ""inside"", comma"\n'
           'bms,14,h4,1,"two\nlines"\n'
           'bms,15,h5,2,低難易度\n')
    path = os.path.join(scratch, "cat.csv")
    _write(path, csv)
    rows = catalog_files.read_catalogs(spark, [path]).orderBy("listing_pos").collect()
    assert [r.title for r in rows] == ["NA", "  padded  ", 'quote "inside", comma', "two\nlines", "低難易度"]
    assert rows[0].item_id == "007" and rows[2].item_hash is None  # an unquoted empty field reads as null
    out = os.path.join(scratch, "out")
    files.write_table(catalog_files.read_catalogs(spark, [path]), out, fmt="csv")
    back = files.read_written(spark, out, fmt="csv").orderBy("listing_pos").collect()
    assert [r.title for r in back] == [r.title for r in rows]


def test_tolerant_read_skips_bad_sources(spark, scratch):
    good = os.path.join(scratch, "good.csv")
    _write(good, "type,lr2_id,lr2_hash,level,title\nbms,1,h,1,t\n")
    bad = os.path.join(scratch, "bad.csv")
    _write(bad, 'type,lr2_id,lr2_hash,level,title\nbms,1,"h\n')
    missing = os.path.join(scratch, "missing.csv")
    listings, status = catalog_files.read_catalogs_tolerant(spark, [good, missing, bad])
    assert listings.count() == 1
    assert {r.path: r.status for r in status.collect()} == {good: "loaded", missing: "missing", bad: "malformed"}


def test_registry_document_round_trip(spark, scratch):
    doc = os.path.join(scratch, "reg.json")
    _write(doc, '{\n "h2": ["bms", "2"],\n "h1": ["course", "1"],\n "h2": ["bms", "3"]\n}\n')
    entries = files.read_registry_document(spark, doc)
    state = registry.read_registry(entries)
    assert sorted((r.item_hash, r.item_id, r.position) for r in state.collect()) == [("h1", "1", 2), ("h2", "3", 1)]
    out = os.path.join(scratch, "out_json")
    documents.write_document(state, out)
    again = registry.read_registry(files.read_registry_document(spark, out))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_documents_follow_each_other_and_are_checked():
    assert documents.document_entries(' {"a": ["bms", "1"],\n"b":["course","2"], "a": ["bms", "3"]}') == [
        ("a", "bms", "1"), ("b", "course", "2"), ("a", "bms", "3")]
    assert documents.document_entries("") == documents.document_entries("{}") == []
    for bad in ('{"a": ["bms", 1]}', '{"a": ["bms"]}', '{"a": {"bms": "1"}}', '[["a", "b"]]', '{"a": ["bms", "1"]', "null"):
        with pytest.raises(ValueError):
            documents.document_entries(bad)


def test_registry_of_several_documents(spark, scratch):
    # Made-up documents; a later one repeats a hash with quotes and a line break in it.
    rows = [(5, '{"b": ["bms", "9"]}'), (1, '{"q\\"\\n": ["bms", "1"], "b": ["bms", "2"]}'), (2, ""), (3, None), (4, "{}")]
    entries = documents.parse_documents(spark.createDataFrame(rows, "document_pos long, document string"))
    state = registry.read_registry(entries)
    want = [('q"\n', "bms", "1", 1), ("b", "bms", "9", 2)]
    assert sorted(map(tuple, state.collect()), key=lambda r: r[3]) == want
    for name, table in (("some", state), ("none", state.limit(0))):
        out = os.path.join(scratch, name)
        documents.write_document(table, out)
        again = registry.read_registry(documents.parse_documents(documents.read_document(spark, out)))
        assert sorted(map(tuple, again.collect()), key=lambda r: r[3]) == (want if name == "some" else [])


def test_registry_documents_at_any_position(spark):
    # Made-up documents, placed by numbers as large as a time in microseconds.
    rows = [(1_700_000_000_000_000, '{"b": ["bms", "9"], "c": ["bms", "3"]}'), (-5, '{"b": ["bms", "2"]}')]
    entries = documents.parse_documents(spark.createDataFrame(rows, "document_pos long, document string"))
    assert {tuple(r) for r in registry.read_registry(entries).collect()} == {("b", "bms", "9", 1), ("c", "bms", "3", 2)}


def test_published_files_keep_text(spark, scratch):
    # Made-up titles with everything that CSV has to quote.
    titles = ["  padded ", 'say "hi", you', "two\nlines", "two\r\nlines", "a\rb", "back\\slash", "#x", "", None, "'", '"', "\t"]
    items = spark.createDataFrame([("bms", str(i), None, t, i) for i, t in enumerate(titles)], schemas.ITEM)
    tables = {name: spark.createDataFrame([], schema) for name, schema in
              (("player", schemas.PLAYER), ("record", schemas.RECORD), ("level", schemas.LEVEL), ("grade", schemas.GRADE))}
    published.write_published(tables | {"item": items}, scratch)
    rows = published.read_published(spark, scratch).collect()
    assert {r.file for r in rows} == {"item.csv"}
    assert sorted((r.fields for r in rows), key=lambda f: int(f[1])) == [
        ["bms", str(i), "", t or "", str(i)] for i, t in enumerate(titles)]
    # Any other reader of CSV gets the same, and every file has its header.
    read = []
    for part in glob.glob(f"{scratch}/item.csv/*.csv"):
        with open(part, encoding="utf-8", newline="") as fh:
            header, *body = csv.reader(fh)
        assert header == ["type", "lr2_id", "lr2_hash", "title", "num_notes"]
        read += body
    assert sorted(read) == sorted(r.fields for r in rows)
    with open(glob.glob(f"{scratch}/dan.csv/*.csv")[0], encoding="utf-8") as fh:
        assert fh.read() == "lr2_id,dan_name,dan\n"


def test_registry_document_empty_and_malformed(spark, scratch):
    empty_obj, empty_file, broken = (os.path.join(scratch, n) for n in ("a.json", "b.json", "c.json"))
    _write(empty_obj, "{}")
    _write(empty_file, "")
    _write(broken, "{x")
    assert files.read_registry_document(spark, empty_obj).count() == 0
    assert files.read_registry_document(spark, empty_file).count() == 0
    with pytest.raises(Exception):
        files.read_registry_document(spark, broken).collect()


def test_ranking_pages_are_keyed_by_path(spark, scratch):
    from lampworks.operators import rankings
    root = os.path.join(scratch, "landing")
    page_dir = os.path.join(root, "hash", "2020-01-01", "bms", "4242")
    detail_dir = os.path.join(root, "detail", "2020-01-02", "course", "7")
    os.makedirs(page_dir)
    os.makedirs(detail_dir)
    # Made-up leaderboard pages.
    _write(os.path.join(page_dir, "page-000000.csv"),
           "id,name,clear,pg,gr,minbp,notes\n1,NA,3,100,20,5,500\n2,007,5,200,10,,500\n")
    _write(os.path.join(detail_dir, "page-000001.csv"),
           "id,name,clear,pg,gr,minbp,max_score\n3, padded ,HARD,50,5,9,1001\n")
    rows = files.read_ranking_pages(spark, os.path.join(root, "hash"), relative_to=root)
    detail = files.read_ranking_pages(spark, os.path.join(root, "detail"), detail=True, relative_to=root)
    got = sorted((r.file_name, r.item_type, r.item_id, r.player_id, r.player_name, r.clear, r.minbp, r.num_notes)
                 for r in rankings.conform_rankings(rows, detail, keep=["file_name"]).collect())
    assert got == [
        ("detail/2020-01-02/course/7/page-000001.csv", "course", "7", 3, " padded ", 4, 9, 500),
        ("hash/2020-01-01/bms/4242/page-000000.csv", "bms", "4242", 1, "NA", 3, 5, 500),
        ("hash/2020-01-01/bms/4242/page-000000.csv", "bms", "4242", 2, "007", 5, None, 500),
    ]


def test_dataset_tables_equal_in_csv_and_parquet(spark, small_dir, scratch):
    from lampworks import schemas
    from lampworks.plans import dataset
    outs = {}
    for fmt in ("csv", "parquet"):
        out = os.path.join(scratch, fmt)
        dataset.build_dataset(spark, small_dir, output_dir=out, fmt=fmt, registry_document=True,
                              sort_export=(fmt == "csv"))
        outs[fmt] = out
    for name, schema in (("level", schemas.LEVEL), ("item", schemas.ITEM), ("player", schemas.PLAYER),
                         ("record", schemas.RECORD), ("grade", schemas.GRADE)):
        a = files.read_written(spark, os.path.join(outs["csv"], name), schema, "csv")
        b = files.read_written(spark, os.path.join(outs["parquet"], name))
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr), name
    doc = registry.read_registry(files.read_registry_document(spark, os.path.join(outs["csv"], "registry_json")))
    snap = spark.read.parquet(os.path.join(outs["csv"], "registry"))
    assert sorted(map(tuple, doc.collect())) == sorted(map(tuple, snap.collect()))
    # The sorted export lists items in key order, file by file.
    keys = []
    for part in sorted(glob.glob(os.path.join(outs["csv"], "item", "part-*.csv"))):
        with open(part, encoding="utf-8", newline="") as fh:
            keys += [tuple(row[:2]) for row in list(csv.reader(fh))[1:]]
    assert keys == sorted(keys)


def test_manifest_drives_catalog_loading(spark, scratch):
    from lampworks.operators import catalog
    os.makedirs(os.path.join(scratch, "lists"))
    _write(os.path.join(scratch, "lists", "a.csv"), "type,lr2_id,lr2_hash,level,title\nbms,1,h1,1,A\nBMS,2,,2,B\n")
    _write(os.path.join(scratch, "b.csv"), "type,lr2_id,lr2_hash,level,title\ncourse,3,h3,9,C\n")
    _write(os.path.join(scratch, "manifest.csv"),
           "name,path,is_dan\nFirst,./lists/a.csv,0\nWeb,https://x.example/t.html,0\n"
           "Ladder,lists/../b.csv,1\nGone,./nope.csv,0\n")
    with pytest.raises(Exception):
        catalog_files.load_manifest_catalogs(spark, os.path.join(scratch, "manifest.csv"))[1].collect()
    sources, listings, status = catalog_files.load_manifest_catalogs(spark, os.path.join(scratch, "manifest.csv"),
                                                             tolerant=True)
    assert {r.source_pos: r.status for r in status.collect()} == {0: "loaded", 1: "remote", 2: "loaded",
                                                                   3: "missing"}
    kept = catalog.union_catalogs(sources, listings).collect()
    assert sorted(((r.catalog_name, r.item_type, r.item_id) for r in kept), key=repr) == sorted([
        ("First", None, "2"), ("First", "bms", "1"), ("Ladder", "course", "3")], key=repr)
    assert [r.is_ladder for r in sources.orderBy("source_pos").collect()] == [False, False, True, False]


def test_tolerant_read_works_without_a_checkpoint_folder_and_raises_other_errors(spark, scratch, monkeypatch):
    good = os.path.join(scratch, "good.csv")
    _write(good, "type,lr2_id,lr2_hash,level,title\nbms,1,h,1,t\n")
    prepared = []
    monkeypatch.setattr(catalog_files, "checkpoint_root", lambda s: prepared.append(s))
    _, status = catalog_files.read_catalogs_tolerant(spark, [good])
    assert prepared and [r.status for r in status.collect()] == ["loaded"]

    def full_disk(*args, **kwargs):
        raise OSError("No space left on device")

    monkeypatch.setattr(catalog_files, "read_csv_files", full_disk)
    with pytest.raises(OSError):
        catalog_files.read_catalogs_tolerant(spark, [good])


def test_ranking_pages_keep_quotes_and_follow_each_header(spark, scratch):
    root = os.path.join(scratch, "landing", "bms", "5")
    os.makedirs(root)
    # Made-up leaderboard pages.
    _write(os.path.join(root, "page-1.csv"),
           'id,name,clear,pg,gr,minbp,notes\n1,"say ""hi"", you",3,100,20,5,500\n')
    _write(os.path.join(root, "page-2.csv"), "name,id,clear,pg,gr,minbp,notes\n8,777,2,1,2,,500\n")
    rows = files.read_ranking_pages(spark, os.path.join(scratch, "landing")).collect()
    assert sorted((r.player_id, r.player_name, r.clear, r.pg, r.minbp) for r in rows) == [
        (1, 'say "hi", you', 3, 100, 5), (777, "8", 2, 1, None)]


@pytest.mark.parametrize("page", ["id,name,clear\nx1,a,3\n", "id,name\n1,a,3\n", "1,a,3\n"])
def test_unreadable_page_rows_fail(spark, scratch, page):
    os.makedirs(os.path.join(scratch, "bms", "5"))
    _write(os.path.join(scratch, "bms", "5", "page-1.csv"), page)
    with pytest.raises(Exception):
        files.read_ranking_pages(spark, scratch).collect()


def test_manifest_may_be_a_uri(spark, scratch):
    _write(os.path.join(scratch, "a.csv"), "type,lr2_id,lr2_hash,level,title\nbms,1,h1,1,A\n")
    _write(os.path.join(scratch, "manifest.csv"), "name,path,is_dan\nFirst,./a.csv,0\n")
    _, listings, status = catalog_files.load_manifest_catalogs(spark, f"file:{scratch}/manifest.csv")
    assert listings.count() == 1 and [r.status for r in status.collect()] == ["loaded"]


def test_many_files_of_any_layout_load_in_a_few_jobs(spark, scratch):
    # Made-up catalogs: every file has its own column order, and titles hold what CSV has to quote.
    columns = ["title", "level", "lr2_hash", "lr2_id", "type", "remark"]
    titles = ["NA", " padded ", 'say "hi", you', "two\nlines", "two\r\nlines", "a\rb", "back\\slash", "#x", "", "低難易度"]
    want, lines = set(), []
    os.makedirs(f"{scratch}/lists/[odd] {{name}}")
    for i in range(300):
        order = columns[i % 6:] + columns[:i % 6]
        path = f"lists/[odd] {{name}}/f {i}%41.csv" if i % 7 == 0 else f"lists/表{i}.csv"
        rows = [{"title": titles[(i + j) % 10], "level": "", "lr2_hash": f"h{j}", "lr2_id": "007", "type": "bms" if j else "BMS",
                 "remark": "x,"} for j in range(i % 4)]
        with open(f"{scratch}/{path}", "w", encoding="utf-8-sig" if i % 5 == 0 else "utf-8", newline="") as fh:
            out = csv.DictWriter(fh, order, lineterminator="\r\n" if i % 2 else "\n")
            out.writeheader()
            out.writerows(rows)
        lines.append((f"c{i}", path, str(i % 2)))
        want |= {(i, f"c{i}", j + 1, "bms" if j else None, "007", f"h{j}", None, r["title"] or None) for j, r in enumerate(rows)}
    with open(f"{scratch}/manifest.csv", "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh).writerows([("name", "path", "is_dan"), *lines])
    group = f"load-{scratch}"
    spark.sparkContext.setJobGroup(group, "catalog files")
    try:
        loaded = catalogs.load_catalog_files(spark, f"file:{scratch}/manifest.csv", output_dir=f"{scratch}/out")
        assert {tuple(r) for r in loaded.collect()} == want
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 20  # for 300 files
    assert {r.status for r in spark.read.parquet(f"{scratch}/out/sources").collect()} == {"loaded"}


def test_lines_are_loaded_shadowed_or_missing(spark, scratch):
    # Made-up catalogs; the page at a web address has a landed copy.
    os.makedirs(f"{scratch}/landed")
    _write(f"{scratch}/landed/{catalog_files.landed_name('HTTPS://x.example/t')}", "type,title\ncourse,T\n")
    _write(f"{scratch}/a.csv", "title\nonly title\n\n")
    _write(f"{scratch}/bad.csv", 'type,title\nbms,"open\nbms,x\n')
    manifest = "name,path\nA,a.csv\nB,./x/../a.csv\nA,HTTPS://x.example/t\nC,\nD,gone.csv\n"
    _write(f"{scratch}/manifest.csv", manifest)
    got = catalogs.load_catalog_files(spark, f"{scratch}/manifest.csv", f"{scratch}/landed", f"{scratch}/out")
    assert {tuple(r) for r in got.collect()} == {(1, "B", 1, None, None, None, None, "only title"),
                                                 (2, "A", 1, "course", None, None, None, "T")}
    status = spark.read.parquet(f"{scratch}/out/sources").orderBy("source_pos").collect()
    assert [r.status for r in status] == ["shadowed", "loaded", "loaded", "missing", "missing"]
    _write(f"{scratch}/manifest.csv", manifest + "E,bad.csv\n")
    with pytest.raises(ValueError, match="bad.csv"):
        catalogs.load_catalog_files(spark, f"{scratch}/manifest.csv", f"{scratch}/landed", f"{scratch}/out")


def test_a_written_registry_is_read_by_lines(spark, scratch):
    # Made-up hashes with everything that JSON has to escape.
    keys = ['q"x', "two\nlines", "back\\slash", "{", "}", ",", "低", "", "a\u2028b"] + [f"h{i}" for i in range(3000)]
    state = spark.createDataFrame([(k, "bms", f"0{i}", i + 1) for i, k in enumerate(keys)], schemas.REGISTRY)
    documents.write_document(state, f"{scratch}/doc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        entries = documents.read_written_document(spark, f"{scratch}/doc")
        assert spark.read.text(f"{scratch}/doc").rdd.getNumPartitions() > 5
        assert sorted(map(tuple, registry.read_registry(entries).collect())) == sorted(map(tuple, state.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = registry.read_registry(documents.parse_documents(documents.read_document(spark, f"{scratch}/doc")))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, state.collect()))
    documents.write_document(state.limit(0), f"{scratch}/none")
    assert documents.read_written_document(spark, f"{scratch}/none").count() == 0
