"""Known items with the title most similar to a given one.

Titles compare by the pieces of three characters that they hold.  Two titles
that are similar enough must share one of their rarer pieces, so only those are
joined; the pairs that can still share enough are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lampworks.operators.registry import KEY, match_titles, plain_title
from lampworks.session import checkpoint_root

PIECE = 3

# Known titles for each task of a comparison.
TASK_TITLES = 20_000


def pieces(title: Column) -> Column:
    """The distinct runs of three characters of a title; a shorter title is its own only piece."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(title) - PIECE + 1, F.lit(1))),
                       lambda start: F.substring(title, start, F.lit(PIECE)))
    return F.array_distinct(runs)


def _cut(titles: DataFrame) -> DataFrame:
    """Each title with each of its pieces; those of another scope are other pieces."""
    return (titles.select("title", "scope", F.explode(pieces(F.col("title"))).alias("piece"))
            .select("title", "scope", F.struct("scope", "piece").alias("piece")))


def _rare_pieces(titles: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """Each title with each of its ``rare`` pieces, one of which any similar title must share.

    Of n pieces, a title ``least`` similar shares at least ``least * n``; so it
    shares one of any n - ceil(least * n) + 1, and the rarest meet fewest others.
    ``behind`` counts the piece and those less rare, ``pieces`` holds the
    numbers of all that known titles have, and ``size`` counts all.
    """
    known = F.when(F.col("number").isNotNull(), F.struct("titles", "number"))
    ranked = (_cut(titles).join(counts, "piece", "left").groupBy("title", "scope")
              .agg(F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list(known))["number"].alias("pieces")))
    # Pieces that no known title has are the rarest, and meet none.
    behind = F.size("pieces") - F.col("place")
    return (ranked.select("*", F.posexplode("pieces").alias("place", "rare")).withColumn("behind", behind)
            .where(F.col("behind") >= F.ceil(F.col("size") * least - 1e-9)).drop("place"))


def most_similar_titles(asked: DataFrame, known: DataFrame, min_similarity: float) -> DataFrame:
    """For each ``title`` and ``scope`` of ``asked`` the most similar titles of ``known`` in that scope.

    Returns ``title``, ``scope``, ``match`` and ``similarity`` (pieces in both
    titles by pieces in either); several rows if several titles are equally
    similar, none below ``min_similarity``.  A null scope is a scope.
    """
    spark = known.sparkSession
    checkpoint_root(spark)
    # A few MB of titles make millions of comparisons, so tasks are dealt by titles and not by bytes.
    tasks = max(spark.sparkContext.defaultParallelism, -(-known.count() // TASK_TITLES))
    asked, known = (t.select("title", "scope").repartition(tasks, "title", "scope").distinct() for t in (asked, known))
    counts = (_cut(known).groupBy("piece").agg(F.count(F.lit(1)).alias("titles"))
              .withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True))
    left = _rare_pieces(asked, counts, min_similarity).repartition(tasks, "rare")
    right = _rare_pieces(known, counts, min_similarity).repartition(tasks, "rare").select(
        "rare", F.col("title").alias("match"), *[F.col(c).alias(f"of_{c}") for c in ("size", "behind", "pieces")])
    # No title shares more than the smaller one has, nor, from the rarest piece in both on, more than is behind it.
    most = F.least("size", "of_size", "behind", "of_behind")
    total = F.col("size") + F.col("of_size")
    both = F.size(F.array_intersect("pieces", "of_pieces"))
    similarity = F.when(most >= min_similarity * (total - most) - 1e-9, both / (total - both))
    pairs = (left.join(right, "rare").select("title", "scope", "match", similarity.alias("similarity"))
             .where(F.col("similarity") >= min_similarity).distinct())
    best = F.max("similarity").over(Window.partitionBy("title", "scope"))
    return pairs.withColumn("best", best).where("similarity = best").drop("best")


def match_similar_titles(rejects: DataFrame, resolved: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """The known item with the most similar title for each reject whose title equals no known one.

    Known items are those of ``resolved`` with a type and an id; a reject with a
    type of its own is only compared with items of that type.  ``similarity``
    is null and ``candidates`` 0 if no title is similar enough.
    """
    checkpoint_root(rejects.sparkSession)
    unmatched = match_titles(rejects, resolved).where("candidates = 0").select("listing_pos")
    asked = (rejects.join(unmatched, "listing_pos", "left_semi").withColumn("_plain", plain_title())
             .where("_plain IS NOT NULL")
             .select("listing_pos", "catalog_name", F.col("title").alias("landed_title"), F.col("_plain").alias("title"),
                     F.col("item_type").alias("scope")).checkpoint(eager=True))
    # Each item stands under its own type and under no type, so one comparison serves every reject.
    known = (resolved.where(F.col("item_type").isNotNull() & F.col("item_id").isNotNull())
             .select(plain_title().alias("title"), *KEY).where("title IS NOT NULL").distinct()
             .select("*", F.explode(F.array("item_type", F.lit(None))).alias("scope")).checkpoint(eager=True))
    similar = most_similar_titles(asked, known, min_similarity)
    items = known.select(F.col("title").alias("match"), F.col("scope").alias("in_scope"), F.struct(*KEY).alias("item"))
    found = (similar.join(items, (similar["match"] == items["match"]) & F.col("scope").eqNullSafe(F.col("in_scope")))
             .groupBy("title", "scope").agg(F.max("similarity").alias("similarity"),
                                            F.count_distinct("item").alias("candidates"), F.min("item").alias("item"))
             .withColumnsRenamed({"title": "of_title", "scope": "of_scope"}))
    only = F.when(F.col("candidates") == 1, F.col("item"))
    return (asked.join(found, (F.col("title") == F.col("of_title")) & F.col("scope").eqNullSafe(F.col("of_scope")), "left")
            .select("listing_pos", "catalog_name", F.col("landed_title").alias("title"), "similarity",
                    F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                    only["item_type"].alias("match_type"), only["item_id"].alias("match_id")))
