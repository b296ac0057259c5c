"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, but at most a fixed
number of copies of itself.  Whole copies of all its documents are certain;
the rest of the share is a fixed-size sample in which longer documents are
likelier.  Documents are ranked by random odds divided by their inclusion odds
and taken from the front until the share is full.  Where the cut falls is
found by summing words over ever finer ranges of the rank, so a source of any
size is only ever aggregated, never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampworks.functions.positions import with_position
from lampworks.llm.storage import read_landed, small_side, written

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
FILLERS = 3  # documents that may fill what the one at the cut would have exceeded
_DIGIT_BITS, _DIGITS = 12, 4  # a rank is read as 4 digits of 12 bits
_RANK_BITS = _DIGIT_BITS * _DIGITS


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source of ``sized`` (source, size).

    Sources in code point order, null last, take the weights in turn.  The
    targets add up to the size of all sources; none exceeds ``max_copies``
    times its source's size, and what it would have exceeds is shared among
    the others by weight.
    """
    totals = with_position(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                           [F.col("source").asc_nulls_last()], name="place", start=0)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    totals = written(totals.select("source", "source_size", weight.alias("weight"),
                                   (F.col("source_size") * float(max_copies)).alias("most")), "mix-sources")
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        # What one unit of weight gets, once the sources that reach their limit at this rate are served.
        over = F.col("most") <= F.col("weight") * rate
        served, open_weight, count = totals.agg(
            F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight"))),
            F.count(F.when(over, 1))).first()
        if count == full or not open_weight:
            break
        rate, full = (total - (served or 0.0)) / open_weight, count
    return totals.select("source", "source_size",
                         F.least("most", F.col("weight") * rate).alias("target"))


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds, squeezed into an integer of ``_RANK_BITS`` bits."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + 0.5) / float(1 << 52)
    odds = F.col("share") / (1 - F.col("share")) * F.greatest("size", F.lit(1))
    # Scaled by the source's mean size, so that ranks spread over the whole range.
    ratio = F.try_divide(draw / (1 - draw) * F.col("mean_size"), odds)
    return F.least(F.floor(ratio / (1 + ratio) * float(1 << _RANK_BITS)), F.lit((1 << _RANK_BITS) - 1))


def _cuts(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Which documents of a source get one more copy.

    All with a rank below ``cut``, and those with a rank in ``fillers``: behind
    the cut, the longest documents that still fit the words left open.
    """
    ranked = written(
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).where("share > 0")
        .select("source", "size", _rank(seed).alias("rank")), "mix-ranks")
    # start: first rank of the range that holds the cut; before: words of lower ranks.
    found = plan.where("share > 0").select(
        "_source", "rest", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("before"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    for digit in range(1, _DIGITS + 1):
        width = 1 << (_DIGIT_BITS * (_DIGITS - digit))
        bins = (ranked.join(small_side(written(found, "mix-cut")), same)
                .where((F.col("rank") >= F.col("start"))
                       & (F.col("rank") < F.col("start") + (width << _DIGIT_BITS)))
                .groupBy("_source", "rest", "before", (F.col("rank") - F.col("rank") % width).alias("start"))
                .agg(F.sum("size").alias("words"))
                .withColumn("upto", F.col("before") + F.sum("words").over(
                    Window.partitionBy("_source").orderBy("start"))))
        # The last bin holds the cut if rounding leaves a target a little above the sum.
        bin_at = F.struct("start", (F.col("upto") - F.col("words")).alias("before"))
        found = (bins.groupBy("_source", "rest")
                 .agg(F.coalesce(F.min(F.when(F.col("upto") > F.col("rest"), bin_at)), F.max(bin_at)).alias("bin"))
                 .select("_source", "rest", "bin.*"))
    found = found.select("_source", F.col("start").alias("cut"), (F.col("rest") - F.col("before")).alias("gap"),
                         F.array().cast("array<long>").alias("fillers"))
    for _ in range(FILLERS):
        found = small_side(written(found, "mix-cut"))
        fit = (ranked.join(found, same)
               .where((F.col("rank") >= F.col("cut")) & (F.col("size") <= F.col("gap"))
                      & ~F.array_contains("fillers", F.col("rank")))
               .groupBy("source").agg(F.max(F.struct("size", "rank")).alias("fit")))
        found = (found.join(fit, same, "left")
                 .select("_source", "cut", (F.col("gap") - F.coalesce("fit.size", F.lit(0))).alias("gap"),
                         F.when(F.col("fit").isNull(), F.col("fillers"))
                         .otherwise(F.array_append("fillers", F.col("fit.rank"))).alias("fillers")))
    return found.drop("gap")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                  max_copies: int = MAX_COPIES, seed: int = 0, keep_columns: bool = False) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words, copies counted) per row; with
    ``keep_columns`` also ``doc``, a struct of all input columns, at the cost
    of a second pass over the texts.  Each source's taken words differ from its
    target by less than the document at the cut, and mostly by a few words.  Draws depend on the seed and the id
    only, so a rerun gives the same mix.  A null source is a source, texts
    without words have size 0 and are taken as often as their source's whole
    copies, and rows that repeat an id are drawn together.
    """
    source = [docs[id_col].alias("id"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size")]
    sized = written(docs.select(*source), "mix-sizes")
    means = sized.groupBy(F.col("source").alias("_source")).agg(
        F.avg(F.greatest("size", F.lit(1))).alias("mean_size"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = small_side(written(
        source_targets(sized, weights, max_copies).join(means, same)
        .select("_source", "source_size", "target", "mean_size", F.floor(times).alias("whole"),
                (F.col("target") - F.floor(times) * F.col("source_size")).alias("rest"),
                (times - F.floor(times)).alias("share")), "mix-plan"))
    cuts = _cuts(sized, plan, seed).withColumnRenamed("_source", "source")
    plan = small_side(written(plan.join(cuts, same, "left").drop("source"), "mix-plan"))
    if keep_columns:
        sized = docs.select(*source, F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    rank = _rank(seed)
    extra = F.coalesce((rank < F.col("cut")) | F.array_contains("fillers", rank), F.lit(False))
    copies = F.col("whole") + extra.cast("long")
    return (sized.join(plan, same)
            .select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken"), *["doc"] * keep_columns))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, in the columns of ``docs``."""
    chosen = mix_documents(docs, keep_columns=True).where("copies > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of every document."""
    docs = read_landed(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
