"""Catalog files: CSV lists of items, one file per catalog, named by a manifest.

All files are read in one scan, however many there are and whatever columns
each has.  Titles may hold line breaks, so a file is split into records by one
task; a record's place in that task's output, counted from the file's header,
is its place in the file.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.functions.csv_text import cell_of, csv_cells
from lampworks.operators.catalog import resolve_sources
from lampworks.session import checkpoint_root

# Column names of catalog files, mapped to the listing layout.
CATALOG_FILE_COLUMNS = {"type": "item_type", "lr2_id": "item_id", "lr2_hash": "item_hash",
                        "level": "level", "title": "title"}

STATUS = "source_pos int, path string, status string"

_ROW_BITS = 40  # of a listing's position; those above name its line in the manifest

# The reader only finds where records end: each is kept as written in ``record``.
_RECORDS = {"header": "false", "multiLine": "true", "mode": "PERMISSIVE", "quote": '"', "escape": '"',
            "columnNameOfCorruptRecord": "record", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class _Place:
    """A file on whatever storage its path names."""

    def __init__(self, spark: SparkSession, path: str):
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = place.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(place)
        self.path = self._path.toString()
        self.uri = re.sub("^file:/+", "file:/", self._path.toUri().toString())  # as a scan names the file

    def exists(self) -> bool:
        return self._store.exists(self._path)


def read_csv_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, dict[str, bool]]:
    """The data rows of CSV files in one scan, and whether each file is sound, by URI.

    Rows: ``file`` (URI), ``row_pos`` (1-based place in the file), ``header``
    and ``cells``.  A file is not sound if its quotes don't match, or a row is shorter or
    longer than the header; it gives no rows.  A file without a header isn't reported.
    The driver holds the header of every file, which is less than the paths it is given.
    """
    if not paths:
        return spark.createDataFrame([], "file string, row_pos long, header array<string>, cells array<string>"), {}
    checkpoint_root(spark)
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
    raw = spark.read.schema("only string, record string").options(**_RECORDS).csv(literal)
    # A record of a single cell is the one kind that the reader takes for whole.
    quoted = F.concat(F.lit('"'), F.replace(F.coalesce("only", F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
    records = (raw.select(F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("file"),
                          F.monotonically_increasing_id().alias("id"),
                          csv_cells(F.coalesce("record", quoted)).alias("cells"))
               .checkpoint(eager=True))
    width = F.size("cells")
    files = records.groupBy("file").agg(
        F.min("id").alias("start"), F.min_by("cells", "id").alias("header"),
        ((F.count("cells") == F.count(F.lit(1))) & (F.min(width) == F.max(width))).alias("sound")).collect()
    headers = spark.createDataFrame([(f.file, f.start, f.header) for f in files if f.sound],
                                    "file string, start long, header array<string>")
    rows = (records.join(F.broadcast(headers), "file")
            .select("file", (F.col("id") - F.col("start")).alias("row_pos"), "header", "cells").where("row_pos > 0"))
    return rows, {f.file: f.sound for f in files}


def _listings(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Listing rows for each manifest line of ``lines`` (source_pos, path, file) from the rows of its file."""
    cells = [cell_of(source).alias(name) for source, name in CATALOG_FILE_COLUMNS.items()]
    return rows.join(F.broadcast(lines), "file").select(
        (F.shiftleft(F.col("source_pos").cast("long"), _ROW_BITS) + F.col("row_pos")).alias("listing_pos"), "path", *cells)


def place_of(listing_pos: str = "listing_pos"):
    """A listing's manifest line (``source_pos``) and its 1-based place in the file (``row_pos``)."""
    return (F.shiftright(listing_pos, _ROW_BITS).cast("int").alias("source_pos"),
            F.col(listing_pos).bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("row_pos"))


def _read_lines(spark: SparkSession, lines: list[tuple[int, str, _Place]], tolerant: bool) -> tuple[DataFrame, dict[str, str]]:
    """The listings of ``lines`` (position, path as written, place) and the state of each file found, by URI."""
    found = {place.uri: place.path for _, _, place in lines if place.exists()}
    rows, sound = read_csv_files(spark, list(found.values()))
    state = {uri: "loaded" if sound.get(uri) else "malformed" for uri in found}
    bad = [found[uri] for uri, how in state.items() if how == "malformed"]
    if bad and not tolerant:
        raise ValueError(f"malformed catalog files: {', '.join(bad)}")
    named = spark.createDataFrame([(pos, path, place.uri) for pos, path, place in lines],
                                  "source_pos int, path string, file string")
    return _listings(rows, named), state


def read_catalogs(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """All catalog files as listing rows; a file that is missing or malformed fails the job.

    ``listing_pos`` increases within a file, and files come in the given order.
    """
    lines = [(i, p, _Place(spark, p)) for i, p in enumerate(paths)]
    listings, state = _read_lines(spark, lines, tolerant=False)
    missing = [path for _, path, place in lines if place.uri not in state]
    if missing:
        raise FileNotFoundError(f"missing catalog files: {', '.join(missing)}")
    return listings


def read_catalogs_tolerant(spark: SparkSession, paths: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Like ``read_catalogs``, but a missing or malformed file gives no rows and the job goes on.

    Returns ``(listings, status)`` with one status row per path:
    ``loaded``, ``missing`` or ``malformed``.
    """
    lines = [(i, p, _Place(spark, p)) for i, p in enumerate(paths)]
    listings, state = _read_lines(spark, lines, tolerant=True)
    status = [(i, path, state.get(place.uri, "missing")) for i, path, place in lines]
    return listings, spark.createDataFrame(status, STATUS)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A manifest CSV (name, path and, for ladders, is_dan) as ``catalog_sources`` rows, numbered from 0."""
    rows, sound = read_csv_files(spark, [path])
    if not all(sound.values()) or not sound:
        raise ValueError(f"malformed manifest: {path}")
    flag = F.coalesce(F.lower(cell_of("is_dan")).isin("1", "true"), F.lit(False))
    return rows.select((F.col("row_pos") - 1).cast("int").alias("source_pos"), cell_of("name").alias("catalog_name"),
                       cell_of("path").alias("path"), flag.alias("is_ladder"))


def landed_name(address: str) -> str:
    """The file name under which the page at a web address is kept once it has landed."""
    return hashlib.md5(address.encode()).hexdigest() + ".csv"


def load_manifest_catalogs(spark: SparkSession, manifest_path: str, base: str | None = None,
                           landing: str | None = None, tolerant: bool = False,
                           skip_missing: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a manifest and every catalog file that counts.

    Relative paths start at ``base`` (default: the manifest's folder).  For a web
    address the landed copy in the folder ``landing`` is read, under its
    ``landed_name``.  Of lines with one catalog name only the last counts.

    Returns ``(sources, listings, status)``: the manifest as ``catalog_sources``
    rows; the listings, tagged with the path of their line, whose ``listing_pos``
    ``place_of`` takes apart; and a status for each line: ``no_path``,
    ``remote`` (a web address, and no ``landing``), ``missing``, ``shadowed``,
    ``malformed`` or ``loaded``.  A malformed file fails the job unless ``tolerant``,
    a missing one unless ``tolerant`` or ``skip_missing``.
    """
    # The storage (scheme and authority) is kept apart from the folder's path.
    store, folder = re.fullmatch(r"([a-z][a-z0-9+.-]*:(?://[^/]*)?)?(.*)", _Place(spark, base or manifest_path).path).groups("")
    folder = folder if base else folder.rpartition("/")[0]
    # A manifest lists catalogs, not items: its lines are few by nature, and stay on the driver.
    read = read_manifest(spark, manifest_path)
    sources = spark.createDataFrame(read.collect(), read.schema)
    lines = resolve_sources(sources, folder, keep=["path"]).orderBy("source_pos").collect()
    last = {line.catalog_name: line.source_pos for line in lines}
    places = {}
    for line in lines:
        if line.path is not None and not line.is_url:
            places[line.source_pos] = _Place(spark, store + line.resolved_path)
        elif line.path is not None and landing:
            places[line.source_pos] = _Place(spark, f"{landing.rstrip('/')}/{landed_name(line.path)}")
    counted = [(line.source_pos, line.path, places[line.source_pos]) for line in lines
               if line.source_pos in places and last[line.catalog_name] == line.source_pos]
    listings, state = _read_lines(spark, counted, tolerant)
    status = []
    for line in lines:
        place, shadowed = places.get(line.source_pos), last[line.catalog_name] != line.source_pos
        how = ("no_path" if line.path is None else "remote" if place is None else "missing" if not place.exists()
               else "shadowed" if shadowed else state[place.uri])
        if how == "missing" and not (tolerant or skip_missing or shadowed):
            raise FileNotFoundError(f"missing catalog file: {place.path}")
        status.append((line.source_pos, line.path, how))
    return sources, listings, spark.createDataFrame(status, STATUS)
