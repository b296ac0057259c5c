"""What the registry said at each of its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def registry_history(entries: DataFrame) -> DataFrame:
    """The item each hash meant, from which document on and up to which.

    ``entries`` holds ``document_pos``, ``seq``, ``item_hash``, ``item_type``
    and ``item_id``.  Of a hash written more than once in a document the last
    value counts; a hash that a later document lacks keeps its value.
    ``valid_from`` is the document that gave the value, ``valid_to`` the one that
    gave the next, or null.
    """
    values = entries.groupBy("item_hash", "document_pos").agg(
        F.max_by(F.struct("item_type", "item_id"), "seq").alias("value"))
    in_order = Window.partitionBy("item_hash").orderBy("document_pos")
    before = F.lag("value").over(in_order)
    changes = values.withColumn("before", before).where("before IS NULL OR value <> before")
    return changes.select("item_hash", F.col("document_pos").alias("valid_from"),
                          F.lead("document_pos").over(in_order).alias("valid_to"), "value.item_type", "value.item_id")


def items_at(asked: DataFrame, history: DataFrame) -> DataFrame:
    """The rows of ``asked`` with the item that their ``item_hash`` meant at their ``document_pos``.

    ``item_type`` and ``item_id`` are null where the registry didn't know the
    hash yet.  A hash has one row in the history for each change, so the join
    by hash gives few candidates.
    """
    span = history.withColumnRenamed("item_hash", "of_hash")
    meant = ((F.col("item_hash") == F.col("of_hash")) & (F.col("valid_from") <= F.col("document_pos"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("document_pos"))))
    return asked.join(span, meant, "left").drop("of_hash", "valid_from", "valid_to")
