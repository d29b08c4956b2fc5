"""Connected components of large link tables, and of the few links one task holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1, the smallest node that each one reaches over the given links."""
    roots = np.arange(size)
    while len(left):
        low = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, roots[left], low)
        np.minimum.at(roots, roots[right], low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[left] != roots[right]
        left, right = left[apart], right[apart]
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links ``a``, ``b``.

    Each round hangs the larger neighbours of a node, then the smaller ones, under
    the smallest of them, until only stars are left. The number of rounds grows with
    the logarithm of the longest path. Rounds are cut by checkpoints. Links of a node
    to itself and repeated links change nothing; an empty table gives an empty result.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, state = _settled(pairs)
    while True:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs, now = _settled(small.union(lowest).distinct())
        if now == state:
            break
        state = now
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(pairs.select("v", "v").distinct())


def _settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The pairs, written to the checkpoint folder, and what tells them from those of another round."""
    pairs = pairs.checkpoint()
    return pairs, tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v") % 1_000_003)).first())
