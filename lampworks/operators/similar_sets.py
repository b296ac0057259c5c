"""Pairs of similar sets, such as players who passed largely the same items.

Every set gets many short signatures.  Each is made of the smallest hashes of
its members, so two sets share one with a chance that rises steeply with their
similarity.  Only sets that share a signature are compared in full, so what is
returned is exact; a small share of the pairs just above the bound is missed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.session import checkpoint_root

# The signatures travel with the job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES = 4        # smallest hashes in one signature
MISSED = 0.05     # share of pairs right at the bound that no signature finds
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def signature_count(min_similarity: float) -> int:
    """How many signatures find all but ``MISSED`` of the pairs at the bound."""
    return int(np.ceil(np.log(MISSED) / np.log1p(-min_similarity ** HASHES)))


def signatures(members: np.ndarray, count: int) -> np.ndarray:
    """``count`` signatures of a set of distinct 64-bit hashes."""
    seeds = np.random.default_rng(0).integers(1, 1 << 63, (count * HASHES, 1), np.uint64)
    mixed = (members.astype(np.uint64) ^ seeds) * _MIX
    mixed ^= mixed >> np.uint64(33)
    lowest = (mixed * _MIX).min(axis=1).reshape(count, HASHES)
    folded = np.zeros(count, np.uint64)
    for column in lowest.T:
        folded = (folded ^ column) * _MIX
        folded ^= folded >> np.uint64(29)
    return folded.view(np.int64)


def similar_pairs(members: DataFrame, set_col: str, member_cols: list[str], min_members: int,
                  min_similarity: float) -> DataFrame:
    """Pairs of sets with a similarity of at least ``min_similarity``, each once.

    ``members`` holds distinct members (``member_cols``) of each set
    (``set_col``).  Sets of fewer than ``min_members`` take no part.  Returns
    ``a`` and ``b`` (a < b), ``shared`` (members in both) and ``similarity`` (that
    by the members in either), both exact.
    """
    checkpoint_root(members.sparkSession)
    count = signature_count(min_similarity)

    @pandas_udf("array<long>")
    def signed(sets: pd.Series) -> pd.Series:
        return pd.Series([signatures(np.asarray(s), count) for s in sets])

    sets = (members.groupBy(F.col(set_col).alias("name")).agg(F.collect_list(F.xxhash64(*member_cols)).alias("members"))
            .where(F.size("members") >= min_members).checkpoint(eager=True))
    signs = sets.select("name", F.size("members").alias("size"), F.posexplode(signed("members")).alias("place", "sign"))
    other = signs.select(F.col("name").alias("b"), F.col("size").alias("b_size"), "place", "sign")
    near_size = F.least("size", "b_size") >= min_similarity * F.greatest("size", "b_size") - 1e-9
    pairs = signs.join(other, ["place", "sign"]).where((F.col("name") < F.col("b")) & near_size).select(
        F.col("name").alias("a"), "b").distinct()
    left, right = (sets.select(F.col("name").alias(n), F.col("members").alias(f"of_{n}")) for n in ("a", "b"))
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .select("a", "b", "shared", (F.col("shared") / (F.size("of_a") + F.size("of_b") - F.col("shared"))).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))
