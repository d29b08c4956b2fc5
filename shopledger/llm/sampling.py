"""Bounded training samples that are the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each class, chosen by a hash of their id; smaller classes stay whole.

    Class sizes pass through the driver, as does every model that tells these classes apart.
    """
    sizes = rows.where(F.col(class_col).isNotNull()).groupBy(class_col).count().collect()
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    chosen = F.lit(False)
    for name, size in sizes:
        chosen = chosen | ((F.col(class_col) == name) & (draw * size < most))
    return rows.where(chosen)


def held_out(id_col: str) -> F.Column:
    """A fixed quarter of all ids that models never learn from; null ids belong to the other part."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
