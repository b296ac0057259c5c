"""Groups of hashes and items that belong together, however long the chain between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampworks.functions.blanks import is_blank
from lampworks.functions.positions import with_position
from lampworks.session import checkpoint_root

KEY = ["item_type", "item_id"]


def identity_links(*sources: DataFrame) -> DataFrame:
    """The distinct links between a hash and an item in all ``sources``; a row with a blank part is none."""
    links = None
    for source in sources:
        rows = source.select("item_hash", *KEY)
        links = rows if links is None else links.unionByName(rows)
    for column in ("item_hash", *KEY):
        links = links.where(~is_blank(column))
    return links.distinct()


def lowest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest number it can reach, for the edges ``(a, b)`` between numbers.

    In every round each node learns the smallest root among its neighbours, and then that
    root's own root, so the distance covered doubles and long chains take few rounds.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").unionByName(
        edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    roots = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node").checkpoint(eager=True)
    while True:
        # What a node's neighbours reach, its root reaches as well: both move there.
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("low"))
        heard = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "low").alias("low"))
        offers = heard.select("node", "low").unionByName(heard.select(F.col("root").alias("node"), "low"))
        lower = offers.groupBy("node").agg(F.min("low").alias("low")).checkpoint(eager=True)
        onward = lower.select(F.col("node").alias("at"), F.col("low").alias("further"))
        jumped = lower.join(onward, lower["low"] == onward["at"], "left").select(
            "node", F.least("low", "further").alias("low"))
        after = roots.join(jumped, "node").select("node", F.col("low").alias("root"), (F.col("root") != F.col("low")).alias("moved"))
        after = after.checkpoint(eager=True)
        if after.where("moved").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")


def identity_groups(links: DataFrame) -> DataFrame:
    """Each link with its group, named by the group's smallest item, and the group's size.

    ``items`` and ``hashes`` count the distinct items and hashes that the
    group holds.  Everything that links connect is one group.
    """
    items = with_position(links.select(*KEY).distinct(), KEY, "item").checkpoint(eager=True)
    named = links.join(items, KEY).checkpoint(eager=True)
    # Through a hash its items are linked to the smallest of them; that keeps all connections.
    hubs = named.groupBy("item_hash").agg(F.min("item").alias("b"))
    edges = named.join(hubs, "item_hash").select(F.col("item").alias("a"), "b").where("a <> b").distinct()
    roots = lowest_reachable(edges).withColumnRenamed("node", "item")
    grouped = named.join(roots, "item", "left").withColumn("root", F.coalesce("root", "item"))
    # Each hash lies in one group, so hashes and items are counted apart and added up per group.
    sizes = (grouped.select("root", "item").distinct().groupBy("root").agg(F.count(F.lit(1)).alias("items"))
             .join(grouped.select("root", "item_hash").distinct().groupBy("root").agg(F.count(F.lit(1)).alias("hashes")), "root"))
    first = items.select(F.col("item").alias("root"), F.col("item_type").alias("group_type"), F.col("item_id").alias("group_id"))
    return (grouped.join(sizes.join(first, "root"), "root")
            .select("item_hash", *KEY, "group_type", "group_id", "items", "hashes"))
