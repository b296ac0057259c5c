"""The leaderboard aggregation job, assembled from the operators.

``LeaderboardBuild`` names every intermediate result of the job once, as a
lazily built DataFrame, so each published table and each report reuses the
same plan fragments:

    manifest + listings -> kept listings --+--> refreshed registry
                                           +--> resolved listings --> levels, rejects
                                                                  --> survivor items
    landed rows (both routes, conformed) -> semi-join listed items -> records
                                                                   -> player names
                                                                   -> note votes -> items
    conformed passes + ladder levels -> grades

With ``publish`` the job writes the refreshed registry snapshot first and
resolves listings against the written snapshot, then writes each table and
serves it back from storage, so later steps never recompute earlier ones.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks import schemas
from lampworks.operators import catalog, marts, rankings, registry
from lampworks.functions.sizing import frozen_side
from lampworks.session import scratch_path
from lampworks.sources.documents import write_document
from lampworks.sources.files import read_written, write_table
from lampworks.sources.tables import LandedTables

KEY = ["item_type", "item_id"]


class LeaderboardBuild:
    """All tables of one aggregation run over the landed tables in ``data_dir``."""

    # Results derived from the resolution registry, the level table or the
    # listed rows; dropped whenever one of those is replaced by a written copy.
    _DERIVED = ("_split", "levels", "resolved_full", "items", "listed_keys", "landed", "records",
                "players", "item_table", "ladder_levels", "grades")

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None = None,
                 fmt: str = "parquet", sort_export: bool = False, landed_registry: bool = False,
                 until: str | None = None):
        """``landed_registry`` resolves listings with the registry as landed,
        without adding lookup answers first.  ``until`` leaves out what landed
        from that time on."""
        self.spark = spark
        self.sort_export = sort_export
        self.landed_registry = landed_registry
        self._snapshot: DataFrame | None = None
        self._levels_table: DataFrame | None = None
        self._landed_table: DataFrame | None = None
        self.tables = LandedTables(spark, data_dir, until)
        self._output_dir = output_dir
        self.fmt = fmt

    @property
    def output_dir(self) -> str:
        if self._output_dir is None:
            self._output_dir = scratch_path(self.spark, "leaderboard")
        return self._output_dir

    def _path(self, name: str) -> str:
        return os.path.join(self.output_dir, name)

    def _publish(self, df: DataFrame, name: str, schema=None, fmt: str | None = None) -> DataFrame:
        """Write a table in the output format (``fmt`` overrides it: the
        registry snapshot and intermediate tables are always Parquet) and
        return it as written.  With ``sort_export`` published tables keyed
        by item are written in key order (a distributed range sort)."""
        fmt = fmt or self.fmt
        if self.sort_export and name in ("level", "item", "record") and fmt == self.fmt:
            # Players behind the key let the sort split a hot item's records.
            df = df.orderBy(*KEY, *["player_id"] * (name == "record"))
        write_table(df, self._path(name), fmt)
        return read_written(self.spark, self._path(name), schema, fmt)

    def _written(self, name: str, schema=None, fmt: str | None = None) -> DataFrame:
        return read_written(self.spark, self._path(name), schema, fmt or self.fmt)

    # ------------------------------------------------------------ catalogs

    @cached_property
    def kept(self) -> DataFrame:
        """Kept, cleaned listings of every loaded catalog."""
        return catalog.union_catalogs(self.tables.catalog_sources, self.tables.catalog_listings)

    @cached_property
    def base_registry(self) -> DataFrame:
        """The registry as landed, reduced to one value per hash."""
        return registry.registry_values(self.tables.hash_registry)

    @cached_property
    def lookup_answers(self) -> DataFrame:
        return registry.parse_hash_lookups(self.tables.hash_lookups)

    @cached_property
    def _refresh(self) -> tuple[DataFrame, DataFrame]:
        return registry.refresh_registry(self.base_registry, self.kept, self.lookup_answers)

    @property
    def refreshed_registry(self) -> DataFrame:
        """Registry values after adding answers for unknown hashes."""
        return self._refresh[0]

    @property
    def registry_misses(self) -> DataFrame:
        return self._refresh[1]

    def publish_registry(self) -> DataFrame:
        """Write the refreshed registry as a new snapshot (never over the input)
        plus the misses table, and return the snapshot."""
        snapshot = self._publish(registry.numbered(self.refreshed_registry), "registry", fmt="parquet")
        self._publish(self.registry_misses, "registry_misses", schemas.MISSES)
        return snapshot

    def publish_registry_document(self, snapshot: DataFrame) -> None:
        write_document(snapshot, self._path("registry_json"))

    # ------------------------------------------------------------ resolution

    def resolved_ids(self, values: DataFrame) -> DataFrame:
        return registry.resolve_ids(self.kept, values)

    @property
    def registry_for_resolution(self) -> DataFrame:
        """The written snapshot once published, else the landed or the
        refreshed registry."""
        if self._snapshot is not None:
            return self._snapshot
        return self.base_registry if self.landed_registry else self.refreshed_registry

    def _drop_derived(self) -> None:
        for name in self._DERIVED:
            try:
                delattr(self, name)
            except AttributeError:
                pass

    @cached_property
    def _split(self) -> tuple[DataFrame, DataFrame]:
        return registry.split_unresolved(self.resolved_ids(self.registry_for_resolution))

    @property
    def resolvable(self) -> DataFrame:
        """Resolved listings with both a type and an id."""
        return self._split[0]

    @property
    def rejects(self) -> DataFrame:
        return self._split[1].select("listing_pos", "catalog_name", "item_type", "item_id",
                                     "item_hash", "reason")

    @cached_property
    def levels(self) -> DataFrame:
        if self._levels_table is not None:
            return self._levels_table
        return marts.build_levels(self.resolvable)

    @cached_property
    def resolved_full(self) -> DataFrame:
        """Resolvable listings with hashes overwritten by the item's latest hash."""
        return registry.resolve_hashes(self.resolvable,
                                       registry.invert_registry(self.registry_for_resolution))

    @cached_property
    def items(self) -> DataFrame:
        """Survivor listing per resolved item, before note counts."""
        return marts.build_items(self.resolved_full)

    @cached_property
    def listed_keys(self) -> DataFrame:
        """Distinct resolved items, frozen and broadcast when within bounds."""
        return frozen_side(self.levels.select(*KEY).distinct())

    # ------------------------------------------------------------ landed rows

    @cached_property
    def conformed(self) -> DataFrame:
        return rankings.conform_rankings(self.tables.ranking_rows, self.tables.ranking_detail_rows)

    @cached_property
    def landed(self) -> DataFrame:
        """Conformed rows of listed items (repeats and re-collections kept)."""
        if self._landed_table is not None:
            return self._landed_table
        return self.conformed.join(self.listed_keys, KEY, "left_semi")

    @cached_property
    def records(self) -> DataFrame:
        return marts.build_records(self.landed)

    @cached_property
    def players(self) -> DataFrame:
        return rankings.consensus_player_names(self.landed)

    @cached_property
    def item_table(self) -> DataFrame:
        """Survivor items with their voted note count.  Votes of an item only
        involve its own rows, so they are tallied from all landed rows before
        any join, and only per-item tables meet.  A written copy of the listed
        rows serves as well and spares the raw tables a scan."""
        rows = self.conformed if self._landed_table is None else self._landed_table
        voted = rankings.consensus_note_counts(rows)
        return marts.attach_note_counts(self.items, voted, how="inner")

    @cached_property
    def ladder_levels(self) -> DataFrame:
        ladders = marts.ladder_catalogs(self.tables.catalog_sources)
        return frozen_side(marts.ladder_levels(self.levels.join(ladders, "catalog_name", "left_semi")))

    def grades_from(self, rows: DataFrame) -> DataFrame:
        return marts.ladder_grades(rows, self.ladder_levels)

    @cached_property
    def grades(self) -> DataFrame:
        """Ladder items are listed items, so passes are matched to ladder
        levels straight from the conformed rows, with no listed-key join."""
        return self.grades_from(self.conformed)

    @cached_property
    def landed_keys(self) -> DataFrame:
        return rankings.landed_keys(self.tables.ranking_rows, self.tables.ranking_detail_rows)

    # ------------------------------------------------------------ publishing

    def use_registry_snapshot(self, snapshot: DataFrame) -> None:
        """Resolve listings against a written registry snapshot from now on."""
        self._snapshot = snapshot.select("item_hash", "item_type", "item_id",
                                         F.struct("position").alias("_order"))
        self._drop_derived()

    def publish_levels(self) -> DataFrame:
        """Refresh and write the registry, then write the rejects and the
        level table; later steps read the level table as written."""
        self.use_registry_snapshot(self.publish_registry())
        self._publish(self.rejects, "rejects", schemas.REJECTS)
        self._levels_table = self._publish(self.levels, "level", schemas.LEVEL)
        self._drop_derived()
        return self._levels_table

    def publish_all(self) -> dict[str, DataFrame]:
        """Write every table of the job and return them as read back.

        The listed leaderboard rows are written once and every later table is
        derived from that copy, so the large input is scanned and joined once.
        """
        out = {"level": self.publish_levels()}
        landed = self._publish(self.landed, "landed_rows", fmt="parquet")
        self._landed_table = landed
        self._drop_derived()
        out["record"] = self._publish(self.records, "record", schemas.RECORD)
        out["player"] = self._publish(self.players, "player", schemas.PLAYER)
        out["item"] = self._publish(self.item_table, "item", schemas.ITEM)
        out["grade"] = self._publish(self.grades_from(landed), "grade", schemas.GRADE)
        out["registry"] = self._written("registry", fmt="parquet")
        out["rejects"] = self._written("rejects", schemas.REJECTS)
        out["registry_misses"] = self._written("registry_misses", schemas.MISSES)
        return out
