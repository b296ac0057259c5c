"""Landed leaderboard rows: conforming, voting and per-record summaries.

Leaderboard rows are the large table, and one item may hold a large share of
them.  Every summary here is a grouped aggregation whose partial phase runs
before the shuffle (counts, sums, max/min), so a hot item is reduced inside
each task first.  Groupings that hardly shrink their rows, such as best
records, deal them out to tasks of bounded size before they group.  Where rows must be matched to a per-item table, the
per-item table is built by aggregation and joined back; AQE broadcasts it
when its measured size allows and splits the hot partition otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lampworks.functions import votes
from lampworks.functions.clears import CLEAR_LABELS, PASS_CLEAR, clear_from_label, ex_score, floor_half
from lampworks.functions.sizing import frozen_side, spread

KEY = ["item_type", "item_id"]
CONFORMED = ["item_type", "item_id", "player_id", "player_name", "clear", "pg", "gr", "minbp",
             "num_notes"]
ROUTE_HASH, ROUTE_DETAIL = "hash", "detail"


def conform_rankings(rows: DataFrame, detail_rows: DataFrame,
                     keep: Sequence[str] = (), route: bool = False,
                     labels: Sequence[str] = CLEAR_LABELS) -> DataFrame:
    """Both fetch routes in one layout with a 1..5 clear and a note count.

    The by-id route reports a clear label and twice the note count; the label
    becomes its ordinal clamped to 1..5 and the count is halved, rounding
    down.  ``labels`` lists the by-id route's labels in ordinal order.
    ``keep`` carries extra columns (file_name, landed_at) and ``route`` adds
    which route each row came from.
    """
    extra = [F.col(c) for c in keep]
    a = rows.select(*CONFORMED, *extra)
    b = detail_rows.select(
        "item_type", "item_id", "player_id", "player_name",
        clear_from_label("clear_label", tuple(labels)).alias("clear"), "pg", "gr", "minbp",
        floor_half("max_score").alias("num_notes"), *extra)
    if route:
        a = a.withColumn("route", F.lit(ROUTE_HASH))
        b = b.withColumn("route", F.lit(ROUTE_DETAIL))
    return a.unionByName(b)


def landed_keys(rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Distinct (type, id) with at least one landed row in either route."""
    return rows.select(*KEY).unionByName(detail_rows.select(*KEY)).distinct()


# ---------------------------------------------------------------- votes

def note_count_tally(conformed: DataFrame) -> DataFrame:
    return votes.tally(conformed.where(F.col("item_type").isNotNull() & F.col("item_id").isNotNull()),
                       KEY, "num_notes")


def consensus_note_counts(conformed: DataFrame) -> DataFrame:
    """Per item, the most frequent non-null note count (ties to the smallest)."""
    return votes.winner(note_count_tally(conformed), KEY, "num_notes")


def consensus_ties_all(conformed: DataFrame) -> DataFrame:
    """Per item, every most-frequent note count (ascending) and its count."""
    return votes.all_winners(note_count_tally(conformed), KEY, "num_notes")


def consensus_player_names(conformed: DataFrame) -> DataFrame:
    """Per player, the name shown most often (exact text; ties to the
    smallest in binary order; null when every name is null)."""
    tallied = votes.tally(conformed.where(F.col("player_id").isNotNull()), ["player_id"], "player_name")
    return votes.winner(tallied, ["player_id"], "player_name", out="name")


def note_count_conflicts(conformed: DataFrame) -> DataFrame:
    """Items whose rows disagree on the note count: the vote and the spread."""
    tallied = note_count_tally(conformed).where(F.col("num_notes").isNotNull())
    voted = votes.winner(tallied, KEY, "num_notes", out="voted")
    return (tallied.join(voted, KEY)
            .groupBy(*KEY).agg(
                F.count(F.lit(1)).alias("n_values"),
                F.first("voted").alias("voted"),
                F.min("num_notes").alias("min_notes"),
                F.max("num_notes").alias("max_notes"),
                F.sum(F.when(F.col("num_notes") != F.col("voted"), F.col("votes")).otherwise(0))
                .alias("off_rows"))
            .where(F.col("n_values") >= 2)
            .select(*KEY, F.col("n_values").cast("long"), "voted", "min_notes", "max_notes",
                    F.col("off_rows").cast("long")))


def name_change_history(conformed: DataFrame) -> DataFrame:
    """Players shown under two or more names, with each name's count, first
    landing and whether it is the voted name.  Needs ``landed_at``."""
    named = conformed.where(F.col("player_name").isNotNull() & F.col("player_id").isNotNull())
    per_name = named.groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed"))
    per_player = Window.partitionBy("player_id")
    order = F.struct((-F.col("rows")).alias("n"), F.col("player_name").alias("v"))
    ranked = (per_name
              .withColumn("_names", F.count(F.lit(1)).over(per_player))
              .withColumn("_best", F.min(order).over(per_player)))
    return ranked.where(F.col("_names") >= 2).select(
        "player_id", "player_name", F.col("rows").cast("long"), "first_landed",
        (F.col("player_name") == F.col("_best")["v"]).alias("is_current"))


# ---------------------------------------------------------------- best records

def best_records(conformed: DataFrame, dealt_by: Sequence[str] = (*KEY, "player_id")) -> DataFrame:
    """Per (item, player): best clear, best score and fewest misses, each
    taken independently over all of the player's rows for the item.

    Where the records are next grouped by player, ``dealt_by`` the player
    alone keeps that grouping in the same tasks, without another shuffle.
    """
    return spread(conformed, dealt_by).groupBy(*KEY, "player_id").agg(
        F.max("clear").alias("clear"),
        F.max(ex_score()).alias("ex_score"),
        F.min("minbp").alias("minbp"))


def item_clear_lamps(best: DataFrame) -> DataFrame:
    """Per item and best clear (null included): how many players hold it."""
    return best.groupBy(*KEY, "clear").agg(F.count(F.lit(1)).alias("players"))


def player_lamp_summary(best: DataFrame) -> DataFrame:
    """Per player: items held at each best clear status."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias
    c = F.col("clear")
    return best.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("items"),
        n(c == 1)("failed"), n(c == 2)("easy"), n(c == 3)("normal"),
        n(c == 4)("hard"), n(c == 5)("full_combo"), n(c.isNull())("no_status"))


def leaderboard_top(best: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` players per item by score, then fewest misses, then id.

    A ``row_number() <= k`` filter is planned with a group limit, so each task
    keeps only its own top ``k`` rows per item before the shuffle.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("ex_score").desc(), F.col("minbp").asc_nulls_last(),
                                         F.col("player_id").asc())
    return (best.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*KEY, F.col("rank").cast("int"), "player_id", "ex_score", "minbp"))


def record_score_rates(conformed: DataFrame, voted: DataFrame) -> DataFrame:
    """Score rate of every row against its item's voted note count."""
    v = frozen_side(voted.select(*KEY, F.col("num_notes").alias("_voted")))
    rate = F.when(F.col("_voted") != 0, ex_score() / (F.col("_voted") * 2))
    return conformed.join(v, KEY, "left").select(
        *KEY, "player_id", "clear", rate.cast("double").alias("score_rate"))


def best_score_rates(best: DataFrame, voted: DataFrame) -> DataFrame:
    """Per (item, player): best score / (2 * voted notes); pairs whose voted
    count is null or 0 are skipped."""
    v = frozen_side(voted.where(F.col("num_notes").isNotNull() & (F.col("num_notes") != 0))
                    .select(*KEY, F.col("num_notes").alias("_voted")))
    return best.join(v, KEY, "inner").select(
        *KEY, "player_id", (F.col("ex_score") / (F.col("_voted") * 2)).cast("double").alias("rate"))


def item_play_stats(records: DataFrame) -> DataFrame:
    """Per item: records, distinct players, passes and pass share."""
    per_player = records.groupBy(*KEY, "player_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("clear") >= PASS_CLEAR, 1)).alias("_p"),
        F.count("clear").alias("_c"))
    return per_player.groupBy(*KEY).agg(
        F.sum("_n").cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("players"),
        F.sum("_p").cast("long").alias("passes"),
        F.sum("_c").alias("_c")
    ).select(*KEY, "records", "players", "passes",
             F.when(F.col("_c") > 0, F.col("passes") / F.col("_c")).cast("double").alias("pass_share"))


# ---------------------------------------------------------------- collections

def latest_collection_records(conformed: DataFrame) -> DataFrame:
    """Rows landed on each item's latest collection day (UTC date)."""
    day = F.to_date("landed_at")
    last = frozen_side(conformed.groupBy(*KEY).agg(F.max(day).alias("_day")))
    return (conformed.join(last, KEY, "inner")
            .where(day == F.col("_day"))
            .drop("_day"))


def collection_freshness(rows: DataFrame, detail_rows: DataFrame, as_of: str = "2021-01-01 00:00:00",
                         max_age_days: int = 180) -> DataFrame:
    """Per item: last landing, number of collection days, age and staleness."""
    landed = rows.select(*KEY, "landed_at").unionByName(detail_rows.select(*KEY, "landed_at"))
    per_day = landed.groupBy(*KEY, F.to_date("landed_at").alias("_day")).agg(
        F.max("landed_at").alias("_last"))
    per_item = per_day.groupBy(*KEY).agg(F.max("_last").alias("last_landed"),
                                         F.count(F.lit(1)).cast("long").alias("collections"))
    micros = F.expr(f"timestampdiff(MICROSECOND, last_landed, TIMESTAMP_NTZ'{as_of}')")
    age = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return per_item.select(*KEY, "last_landed", "collections", age.alias("age_days"),
                           (age > max_age_days).alias("stale"))


def daily_landing_volume(rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Per fetch route and UTC day: rows, distinct files and distinct items.

    Rows are first counted per (route, day, file, item); the distinct counts
    then run over that much smaller table.
    """
    def per_file(df, route):
        return df.groupBy(F.lit(route).alias("route"), F.to_date("landed_at").alias("day"),
                          "file_name", *KEY).agg(F.count(F.lit(1)).alias("_n"))
    files = per_file(rows, ROUTE_HASH).unionByName(per_file(detail_rows, ROUTE_DETAIL))
    return files.groupBy("route", "day").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.countDistinct("file_name").cast("long").alias("files"),
        F.countDistinct(*KEY).cast("long").alias("items"))


# Path of a landed page: <folder...>/<day>/<type>/<id>/page-<n>.csv
PAGE_PATH = r"^(.*)/([^/]*)/([^/]*)/([^/]*)$"


def repeated_row_audit(df: DataFrame, route: str) -> DataFrame:
    """One data-quality row for one route's landed table."""
    exact = spread(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    # An item was collected again if its pages lie in more than one folder.
    folder = F.regexp_extract("file_name", r"^(.*)/[^/]*/[^/]*/[^/]*$", 1)
    items = (spread(df.select(*KEY, "player_id", folder.alias("_folder")), [*KEY, "player_id"]).groupBy(*KEY, "player_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_folder").alias("_low"), F.max("_folder").alias("_high"))
             .groupBy(*KEY).agg(F.count_if(F.col("_n") > 1).alias("_repeats"),
                                (F.min("_low") < F.max("_high")).alias("_again"))
             .agg(F.sum("_repeats").alias("multi_player_items"), F.count_if("_again").alias("recollected_items")))
    measures = ["total_rows", "distinct_rows", "multi_player_items", "recollected_items"]
    # Two rows with half of the measures each, folded into one.
    return exact.unionByName(items, allowMissingColumns=True).agg(
        *[F.coalesce(F.max(m), F.lit(0)).cast("long").alias(m) for m in measures]).select(
        F.lit(route).alias("route"), "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "multi_player_items", "recollected_items")


def landing_file_audit(rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Per landed file: the item and page its path names, its rows, its last
    landing, and how many rows name a different item than the path."""
    def per_item(df):
        return df.groupBy("file_name", *KEY).agg(F.count(F.lit(1)).alias("_n"),
                                                F.max("landed_at").alias("_t"))
    parts = per_item(rows).unionByName(per_item(detail_rows))
    path_type = F.regexp_extract("file_name", PAGE_PATH, 2)
    path_id = F.regexp_extract("file_name", PAGE_PATH, 3)
    page_text = F.regexp_extract(F.regexp_extract("file_name", PAGE_PATH, 4), r"^page-(\d+)", 1)
    page = F.when(page_text != "", page_text).try_cast("long")
    off = (~F.col("item_type").eqNullSafe(path_type)) | (~F.col("item_id").eqNullSafe(path_id))
    return parts.groupBy("file_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.max("_t").alias("landed_at"),
        F.sum(F.when(off, F.col("_n")).otherwise(0)).cast("long").alias("mismatched"),
    ).select("file_name", path_type.alias("item_type"), path_id.alias("item_id"),
             page.alias("page"),
             "rows", "landed_at", "mismatched")


# ---------------------------------------------------------------- raw pages

# Columns of a landed leaderboard page and their names in the row layout.
PAGE_COLUMNS = {"id": "player_id", "name": "player_name", "clear": "clear", "pg": "pg", "gr": "gr",
                "minbp": "minbp", "notes": "num_notes"}
DETAIL_PAGE_COLUMNS = {"id": "player_id", "name": "player_name", "clear": "clear_label", "pg": "pg",
                       "gr": "gr", "minbp": "minbp", "max_score": "max_score"}


def normalize_ranking_page(pages: DataFrame, detail: bool = False) -> DataFrame:
    """Landed page rows (text columns plus ``file_name`` and ``landed_at``) in
    the landed-table layout: page columns renamed and typed, and every row
    tagged with the item its path names (``.../<type>/<id>/page-<n>.csv``).
    An empty number is null; text that is no number fails the job."""
    mapping = DETAIL_PAGE_COLUMNS if detail else PAGE_COLUMNS
    types = {"player_id": "long", "clear": "int", "pg": "long", "gr": "long", "minbp": "long",
             "num_notes": "long", "max_score": "long", "player_name": "string", "clear_label": "string"}

    def col(src, dst):
        if src not in pages.columns:
            return F.lit(None).cast(types[dst]).alias(dst)
        text = F.when(F.trim(f"`{src}`") != "", F.col(f"`{src}`")) if types[dst] != "string" else F.col(f"`{src}`")
        return text.cast(types[dst]).alias(dst)

    return pages.select(
        "file_name",
        F.regexp_extract("file_name", PAGE_PATH, 2).alias("item_type"),
        F.regexp_extract("file_name", PAGE_PATH, 3).alias("item_id"),
        *[col(s, d) for s, d in mapping.items()],
        "landed_at")
