"""Spread documents over shards of nearly equal size, with all copies of a text in one shard.

Groups of equal texts are packed best fit decreasing: the largest group first, each into the
shard with the least room that still holds it, found in a balanced tree. Groups of one size do
the same one after the other, so they are packed as a run: only the number of groups of each size
reaches the driver, and the packing gives each shard ranges of the groups' global order.

Sizes below 65,536 bytes count exactly and larger ones round up to their 16 leading
bits, which bounds that list to 32,768 sizes for each doubling.

Defined cases: a null text has no bytes and equals an empty one; repeated rows are copies; a
group larger than a fair share has a shard to itself; shards stay empty if there are fewer groups;
extra columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.numbering import numbered

SHARDS = 24
# Bytes a document takes in a shard beside its text.
OVERHEAD = 8
EXACT_BITS = 16
# The capacity is settled to this part of a fair share.
CAPACITY_STEPS = 10_000

# Groups of one size, largest first: (size, number of groups).
Sizes = list[tuple[int, int]]
# Consecutive groups of the same order that enter one shard: (number of groups, shard).
Runs = list[tuple[int, int]]


class OpenShards:
    """Shards by remaining capacity in a treap: a search tree that random priorities keep balanced.

    A node is (priority, (room, shard), smaller nodes, larger nodes).
    """

    def __init__(self):
        self.root, self.draw = None, random.Random(1).random

    def _split(self, node, key):
        if node is None:
            return None, None
        priority, here, smaller, larger = node
        if here < key:
            low, high = self._split(larger, key)
            return (priority, here, smaller, low), high
        low, high = self._split(smaller, key)
        return low, (priority, here, high, larger)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return (*low[:3], self._join(low[3], high))
        return (*high[:2], self._join(low, high[2]), high[3])

    def put(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._join(self._join(low, (self.draw(), (room, shard), None, None)), high)

    def take_tightest(self, least: int) -> tuple[int, int] | None:
        """Remove and return the least room that is at least ``least``, and its shard."""
        low, high = self._split(self.root, (least, -1))
        if high is None:
            return None
        node = high
        while node[2]:
            node = node[2]
        _, rest = self._split(high, (node[1][0], node[1][1] + 1))
        self.root = self._join(low, rest)
        return node[1]


def best_fit_decreasing(sizes: Sizes, capacity: int, most: int | None = None) -> Runs | None:
    """Pack all groups into as few shards of one capacity as best fit decreasing needs; None if those are over ``most``.

    A group larger than the capacity fills a shard alone.
    """
    open_shards, runs, used = OpenShards(), [], 0
    for size, left in sizes:
        while left:
            found = open_shards.take_tightest(size)
            if found is None:
                if used == most:
                    return None
                found, used = (max(capacity, size), used), used + 1
            room, shard = found
            fitting = min(left, room // size)
            runs.append((fitting, shard))
            open_shards.put(room - fitting * size, shard)
            left -= fitting
    return runs


def near_equal_shards(sizes: Sizes, shards: int) -> Runs:
    """Pack all groups into a number of shards, with the least capacity that suffices.

    Groups that exceed a fair share of what is left get a shard each; they don't raise the capacity of the others.
    """
    runs, alone = [], 0
    total = sum(size * n for size, n in sizes)
    sizes = list(sizes)
    while sizes and shards - alone > 1 and sizes[0][0] * (shards - alone) > total:
        size, n = sizes[0]
        runs.append((1, alone))
        sizes[0:1] = [(size, n - 1)] if n > 1 else []
        total, alone = total - size, alone + 1
    if not sizes:
        return runs
    most = shards - alone
    fair = -(-total // most)
    step = max(fair // CAPACITY_STEPS, 1)
    # No group is left over once every shard can hold a fair share and the largest group beside it.
    short, slack, packed = 0, step, None
    while packed is None:
        packed = best_fit_decreasing(sizes, fair + slack, most)
        if packed is None:
            short, slack = slack, 2 * slack
    while slack - short > step:
        middle = (short + slack) // 2
        tried = best_fit_decreasing(sizes, fair + middle, most)
        if tried is None:
            short = middle
        else:
            slack, packed = middle, tried
    return runs + [(n, shard + alone) for n, shard in packed]


def _packing_size(size: Column) -> Column:
    """A size that counts exactly when small, and is rounded up to its leading bits when large."""
    spare = F.greatest(F.length(F.bin(size)) - EXACT_BITS, F.lit(0))
    unit = F.pow(F.lit(2), spare).cast("long")
    return (F.ceil(size / unit) * unit).cast("long")


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    capacity: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each document its ``size``, ``text_crc32``, ``shard``, and ``slot`` there, from 0 without gaps.

    With a ``capacity`` in bytes, as many shards of that capacity are filled as needed, and ``shards`` is ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        id_col,
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("text_hash"),
    ).checkpoint()
    groups = rows.groupBy("text_hash").agg(_packing_size(F.sum("size")).alias("group_size"))
    ordered = numbered(groups, [F.col("group_size").desc(), F.col("text_hash").asc()])
    sizes = sorted(map(tuple, ordered.groupBy("group_size").count().collect()), reverse=True)
    runs = best_fit_decreasing(sizes, capacity) if capacity else near_equal_shards(sizes, shards)
    ends = np.cumsum([n for n, _ in runs])
    plan = docs.sparkSession.sparkContext.broadcast((ends, np.array([shard for _, shard in runs], np.int32)))

    @F.pandas_udf("int")
    def shard_at(position: pd.Series) -> pd.Series:
        ends, of_run = plan.value
        return pd.Series(of_run[np.searchsorted(ends, position.to_numpy(), side="right")])

    placed = rows.join(ordered.select("text_hash", shard_at("position").alias("shard")), "text_hash")
    slots = numbered(placed, [F.col(c).asc() for c in ("shard", "text_hash", id_col)], within="shard")
    return slots.select(id_col, "size", "text_crc32", "shard", F.col("position").alias("slot"))
