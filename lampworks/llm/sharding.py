"""Shards that keep linked documents together, by balanced label propagation.

Documents link when they share a group, such as an equal text.  Every document
starts in a shard drawn by its id.  In each round the groups count their
members per shard, and every linked document wishes to move to the shard where
most of its group members are, among those with room.  Quotas admit only as
many moves as a shard has room for, the most linked documents first.  At the
end the documents without links fill all shards to the same number of rows, so
links never cost balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampworks.functions.positions import with_position
from lampworks.llm.storage import read_landed, small_side, written

SHARDS = 16
ROUNDS = 20  # rounds end earlier when no document moves
SALTED_ROWS = 100_000  # members of one group that meet its counts in one task
_SHARE_STEPS = 1 << 20


def shard_capacities(rows: int, shards: int) -> list[int]:
    """Rows of each shard when ``rows`` are dealt evenly; the first shards take what is over."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _wishes(members: DataFrame, room: list[int], number: int) -> DataFrame:
    """Per linked row: its shard, the shard it is drawn to (``target``) and its ``pull``.

    The pull is how many more group members the target holds.  Rows of one
    group only see the same counts, and break ties alike, so they gather.  Rows
    of several groups could swap places for ever; of those a random half rests in each round.
    """
    shards = range(len(room))
    counts = members.groupBy("group", "salts").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.count_if(F.col("shard") == s) for s in shards]).alias("in_shard"))
    # A large group's counts are copied, so that its members meet them in many tasks.
    counts = counts.select("group", "size", "in_shard", F.explode(F.expr("sequence(0, salts - 1)")).alias("salt"))
    seen = (members.withColumn("salt", F.pmod("row", "salts")).join(counts, ["group", "salt"]).groupBy("row", "shard")
            .agg(F.min("group").alias("group"), F.max("size").alias("size"), F.count(F.lit(1)).alias("groups"),
                 F.array(*[F.sum(F.col("in_shard")[s]) for s in shards]).alias("votes")))
    several = F.col("groups") > 1
    options = []
    for s in shards:
        own, votes = F.col("shard") == s, F.col("votes")[s]
        # A shard is open to a group if it has room for a tenth of the members elsewhere.
        is_open = own | (F.lit(room[s] > 0) & (F.lit(10 * room[s]) >= F.col("size") - votes))
        tie = F.when(several & own, len(room)).otherwise(F.pmod(F.lit(s) - F.col("group"), F.lit(len(room))))
        options.append(F.struct(F.when(is_open, votes - F.when(several & own, F.col("groups")).otherwise(0))
                                .otherwise(-1).alias("votes"), tie.alias("tie"), F.lit(s).alias("shard")))
    best = F.greatest(*options) if len(options) > 1 else options[0]
    rests = several & (F.pmod(F.xxhash64("row", F.lit(number)), F.lit(2)) == 0)
    return (seen.withColumn("best", best)
            .select("row", "group", "size", "shard", F.when(rests, F.col("shard")).otherwise(F.col("best.shard")).alias("target"),
                    (F.col("best.votes") - F.element_at("votes", F.col("shard") + 1)).alias("pull")))


def _admitted(wishes: DataFrame, room: list[int]) -> Column | None:
    """Which of the wishes to move fit the room of their targets; None if nobody wishes to move.

    Wishes count by target and by the magnitude of their pull, so what reaches
    the driver depends on the number of shards only.
    """
    level = F.length(F.bin(F.greatest("pull", F.lit(0))))
    asked = wishes.where("target <> shard").groupBy("target", level.alias("level")).count().collect()
    share: dict[int, list[tuple[int, float]]] = {}
    left = list(room)
    for wish in sorted(asked, key=lambda w: -w["level"]):
        part = min(1.0, left[wish["target"]] / wish["count"])
        left[wish["target"]] -= int(part * wish["count"])
        share.setdefault(wish["target"], []).append((wish["level"], part))
    if not share:
        return None
    # Groups move whole if the target can hold them; of a larger one, single rows do.
    fits = F.col("size") <= F.element_at(F.array(*map(F.lit, room)), F.col("target") + 1)
    draw = F.pmod(F.xxhash64(F.when(fits, F.col("group")).otherwise(F.col("row"))), F.lit(_SHARE_STEPS))
    admitted = F.lit(False)
    for target, levels in share.items():
        for number, part in levels:
            admitted = admitted | ((F.col("target") == target) & (level == number)
                                   & (draw < int(part * _SHARE_STEPS)))
    return (F.col("target") != F.col("shard")) & admitted


def gather(members: DataFrame, capacities: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move linked rows together: ``row``, ``group`` (its smallest) and ``shard`` of each.

    ``members`` holds ``row`` (long), ``group`` (long) and the ``shard`` to start
    from; a row may be in several groups.  Shards end at about their
    capacity at most: the last moves into a full one are drawn by chance.
    """
    shards = len(capacities)
    large = (members.groupBy("group").agg(F.floor(F.count(F.lit(1)) / SALTED_ROWS + 1).alias("salts"))
             .where("salts > 1"))
    members = written(members.join(small_side(written(large, "shard-salts")), "group", "left")
                      .withColumn("salts", F.coalesce("salts", F.lit(1).cast("long"))), "shard-links")
    for number in range(rounds):
        held = {r["shard"]: r["count"] for r in
                members.select("row", "shard").distinct().groupBy("shard").count().collect()}
        room = [max(0, capacities[s] - held.get(s, 0)) for s in range(shards)]
        wishes = written(_wishes(members, room, number), "shard-wishes")
        admitted = _admitted(wishes, room)
        if admitted is None:
            break
        moved = wishes.select("row", F.when(admitted, F.col("target")).otherwise(F.col("shard")).alias("shard"))
        members = written(members.drop("shard").join(moved, "row"), "shard-links")
    return members.groupBy("row").agg(F.min("group").alias("group"), F.min("shard").alias("shard"))


def _seat(number: Column, free: list[int], taken: list[int]) -> tuple[Column, Column]:
    """The shard and slot of the ``number``-th free place, counted shard by shard."""
    ends = [sum(free[:s + 1]) for s in range(len(free))]
    shard = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda end: end <= number))
    first = F.array(*[F.lit(taken[s] - ends[s] + free[s]).cast("long") for s in range(len(free))])
    return shard.cast("int"), number + F.get(first, shard)


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Deal the documents to ``shards`` whose row counts differ by one at most, equal texts together.

    Returns per row the id, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, the row's gapless place in its
    shard from 0.  Only a group that no shard can hold is spread, over few
    shards.  Null texts count as empty, and empty texts are equal to each
    other.  Rows that repeat an id, or have none, get places of their own.
    """
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    rows = written(docs.select(
        docs[id_col].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    capacities = shard_capacities(rows.count(), shards)
    groups = written(rows.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shard-groups")
    # The few large groups find their rows where those lie; only rows of the others are shuffled by group.
    large = small_side(written(groups.where(F.col("members") > SALTED_ROWS).select("group", F.lit(True).alias("large")),
                               "shard-groups"))
    marked = rows.join(large, "group", "left")
    start = F.pmod(F.xxhash64("id", "row"), F.lit(shards)).cast("int")
    linked = (marked.where("large IS NULL").join(groups.select("group"), "group", "left_semi")
              .unionByName(marked.where("large")).select("row", "group", start.alias("shard")))
    gathered = written(gather(linked, capacities, rounds), "shard-gathered")

    # Linked rows keep their shard up to its capacity; all others take the free places.
    ranked = written(with_position(gathered, ["shard", "group", "row"], "rank", start=0), "shard-ranked")
    held = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    before = [sum(held.get(s, 0) for s in range(t)) for t in range(shards)]
    taken = [min(capacities[s], held.get(s, 0)) for s in range(shards)]
    slot = F.col("rank") - F.get(F.array(*[F.lit(b).cast("long") for b in before]), F.col("shard"))
    capacity = F.get(F.array(*[F.lit(c).cast("long") for c in capacities]), F.col("shard"))
    kept = ranked.withColumn("slot", slot).where(F.col("slot") < capacity).select("row", "shard", "slot")
    others = with_position(rows.select("row").join(kept, "row", "left_anti"), ["row"], "number", start=0)
    shard, place = _seat(F.col("number"), [c - t for c, t in zip(capacities, taken)], taken)
    places = kept.unionByName(others.select("row", shard.alias("shard"), place.alias("slot")))
    return (rows.join(places, "row")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies of a text together."""
    placed = shard_documents(read_landed(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
