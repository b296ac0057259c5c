import posixpath

from pyspark.sql import functions as F

from lampworks import schemas
from lampworks.functions.blanks import is_blank
from lampworks.functions.paths import resolve_location
from lampworks.operators import catalog


def _python_resolve(path, base):
    """Brute-force statement of the location rule."""
    if path is None:
        return None
    if path.lower().startswith(("http:", "https:")):
        return path
    joined = path if path.startswith("/") else base.rstrip("/") + "/" + path
    out = []
    for seg in joined.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if out:
                out.pop()
            continue
        out.append(seg)
    return "/" + "/".join(out)


PATHS = ["https://a.example/x", "HTTP://B.example/Y/../z", "./local/p.csv", "../shared/./l/../p2.csv",
         "/srv/c/a.csv", "ladder/sp.csv", "../../../../x", "/", ".", "a//b/./c/..", None,
         "HtTpS:odd", "ftp://not-web/x", "表/index.csv"]


def test_resolve_location_matches_rule(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    got = [r[0] for r in df.select(resolve_location("path", "/srv/manifest")).collect()]
    assert got == [_python_resolve(p, "/srv/manifest") for p in PATHS]
    assert _python_resolve("/a/./b/../c", "/x") == posixpath.normpath("/a/./b/../c")


def test_resolve_sources_flags_web_locations(spark):
    src = spark.createDataFrame([(0, "A", "https://x/y", False), (1, "B", "./b.csv", False),
                                 (2, "C", None, False)], schemas.CATALOG_SOURCES)
    rows = {r.source_pos: r for r in catalog.resolve_sources(src, "/base").collect()}
    assert (rows[0].resolved_path, rows[0].is_url) == ("https://x/y", True)
    assert (rows[1].resolved_path, rows[1].is_url) == ("/base/b.csv", False)
    assert (rows[2].resolved_path, rows[2].is_url) == (None, None)


def test_blank_sentinels_are_exact(spark):
    df = spark.createDataFrame([(None,), ("",), ("0",), ("00",), ("2",), (" 0",)], "v string")
    got = [r[0] for r in df.select(is_blank("v")).collect()]
    assert got == [True, True, True, False, False, False]


def _sources(spark):
    # Made-up manifest and catalog rows for the tests below.
    return spark.createDataFrame([
        (0, "Insane", "p0.csv", False), (1, "Normal", "p1.csv", False),
        (2, "Insane", "p2.csv", False), (3, "Ladder", "p3.csv", True),
        (4, "Gone", "p4.csv", False), (5, "Nowhere", None, False)], schemas.CATALOG_SOURCES)


def _listings(spark):
    return spark.createDataFrame([
        (1, "p0.csv", "bms", "1", "h1", "1", "shadowed row"),
        (2, "p1.csv", "BMS", "", "", "2", "odd type, blank id and hash"),
        (3, "p1.csv", "course", "0", None, "3", "zero id stays"),
        (4, "p2.csv", " course", " 7", "h7", "?", "padded values"),
        (5, "p2.csv", "bms", "5", "h5", "★5", 'quoted "title", with comma'),
        (6, "p3.csv", "bms", "5", "h5", "9", "ladder row"),
    ], schemas.CATALOG_LISTINGS)


def test_union_keeps_last_line_and_cleans(spark):
    out = {r.listing_pos: r for r in catalog.union_catalogs(_sources(spark), _listings(spark)).collect()}
    assert sorted(out) == [2, 3, 4, 5, 6]
    assert out[2].item_type is None and out[2].item_id is None and out[2].item_hash is None
    assert out[3].item_id == "0" and out[3].catalog_name == "Normal"
    assert out[4].item_type is None and out[4].item_id == " 7" and out[4].source_pos == 2
    assert out[6].catalog_name == "Ladder" and out[6].source_pos == 3


def test_source_status_precedence(spark):
    rows = {r.source_pos: r.status for r in
            catalog.catalog_source_status(_sources(spark), _listings(spark)).collect()}
    assert rows == {0: "shadowed", 1: "loaded", 2: "loaded", 3: "loaded", 4: "missing", 5: "no_path"}


def test_normalize_catalog_without_hash_column(spark):
    wide = spark.createDataFrame([(1, "u", "12", "★1", "t", "a")],
                                 "listing_pos long, source_url string, bmsid string, level string, "
                                 "title string, artist string")
    row = catalog.normalize_catalog(wide).collect()[0]
    assert (row.item_type, row.item_id, row.item_hash, row.level) == ("bms", "12", None, "★1")


def test_select_sources_numbers_from_zero(spark):
    idx = spark.createDataFrame([(5, "https://d.example/a"), (2, "https://d.example/b"),
                                 (3, "https://other/c")], "entry_pos int, url string")
    got = [(r.ordinal, r.entry_pos) for r in catalog.select_sources(idx, "d.example").orderBy("ordinal").collect()]
    assert got == [(0, 2), (1, 5)]
