"""Positions in a global order, for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[Column], within: str | None = None) -> DataFrame:
    """The rows with ``position``, 0, 1, 2 and so on in ``order``, or anew for each value of the column ``within``.

    ``order`` has to begin with ``within``. Rows are dealt out by ranges of the order and
    sorted there, so equal leading keys spread over many tasks. The sorted rows are written to
    the checkpoint folder: partition numbers and places no longer change if an executor is lost.
    Only one count for each partition and group is summed up and broadcast.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    held = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__place", place)
        .checkpoint()
    )
    group = F.col(within) if within else F.lit(0)
    runs = held.groupBy("__part", group.alias("__group")).agg(F.count("*").alias("__rows"), F.min("__place").alias("__first"))
    before = F.sum("__rows").over(Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("__part", "__group", (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__start"))
    joined = held.withColumn("__group", group).join(F.broadcast(starts), ["__part", "__group"])
    return joined.select(*rows.columns, (F.col("__start") + F.col("__place")).alias("position"))
