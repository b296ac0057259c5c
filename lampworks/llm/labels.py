"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lampworks.llm.storage import small_side, written


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, limit: int,
                    id_col: str = "doc_id") -> DataFrame:
    """``rows`` with the column ``label``, for at most ``limit`` labelled ids drawn by a hash of the id.

    The drawn labels are few, so the rows are filtered where they lie.  Of an
    id labelled more than once, the larger label counts.
    """
    drawn = (labels.where(labels[label].isNotNull() & labels[id_col].isNotNull())
             .groupBy(labels[id_col].alias("_labelled")).agg(F.max(label).alias("_label"))
             .orderBy(F.xxhash64("_labelled"), "_labelled").limit(limit))
    joined = rows.join(small_side(written(drawn, "labels")), rows[id_col] == F.col("_labelled"))
    return joined.select(*[rows[c] for c in rows.columns if c != label], F.col("_label").alias(label))
