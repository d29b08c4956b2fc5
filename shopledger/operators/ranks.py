"""Ranks inside groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ids that differ only in their last bits form a block; ids are unique, so a block has at most 65,536 rows.
BLOCK_BITS = 16


def ranked(rows: DataFrame, group: list[str], id_col: str, name: str) -> DataFrame:
    """The rows with ``name``, their place from 1 in id order within their group; null keys form a group too.

    A group is ranked block by block of its ids, each in its own window, so a group that holds much
    of the table is spread over many tasks. Only groups that reach over several blocks get
    offsets joined to them.
    """
    keyed = rows.withColumn("_block", F.shiftright(F.col(id_col), BLOCK_BITS))
    reach = keyed.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    blocks = Window.partitionBy(*group).orderBy("_block")
    before = F.sum("_n").over(blocks.rowsBetween(Window.unboundedPreceding, -1))
    offsets = reach.withColumn("_before", before).filter(F.col("_before").isNotNull()).drop("_n")
    offsets = offsets.toDF(*(f"_o{i}" for i in range(len(group) + 1)), "_before")
    same = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate([*group, "_block"])]
    )
    place = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(id_col))
    return (
        keyed.withColumn("_place", place)
        .join(offsets, same, "left")
        .select(*rows.columns, (F.coalesce("_before", F.lit(0)) + F.col("_place")).cast("bigint").alias(name))
    )
