"""Compare the rows of each group with its probes, however large a group is.

Rows to be found (``side`` 0) and probes (``side`` above 0) meet where they share
the key columns. Keys with many rows are dealt over several tiles: a row goes to
one tile, a probe to all tiles of its key. Tasks then read their rows sorted, hold
the rows of one tile and let its probes stream past.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2000
# A list of keys with more than this is joined by shuffle instead of broadcast.
MOST_BROADCAST = 50_000


def compare_groups(
    rows: DataFrame, keys: list[str], id_col: str, compare: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to tables of sorted rows and the number of the group that each row belongs to.

    In every group, rows come before probes. A pair of a row and a probe appears in one call only.
    """
    large = (
        rows.where("side = 0")
        .groupBy(keys)
        .agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
        .where("tiles > 1")
        .checkpoint()
    )
    if (n := large.count()) == 0:
        dealt = rows.withColumn("tile", F.lit(0))
    else:
        tiles = F.coalesce("tiles", F.lit(1))
        own = F.array(F.pmod(F.xxhash64(id_col), tiles).cast("int"))
        tile = F.when(F.col("side") == 0, own).otherwise(F.sequence(F.lit(0), tiles - 1))
        joined = rows.join(F.broadcast(large) if n <= MOST_BROADCAST else large, keys, "left")
        dealt = joined.withColumn("tile", F.explode(tile)).drop("tiles")
    order = [*keys, "tile"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            if table.num_rows:
                columns = [table[c].to_numpy() for c in order]
                new = np.zeros(table.num_rows, dtype=bool)
                for column in columns:
                    new[1:] |= column[1:] != column[:-1]
                group = np.cumsum(new)
                yield from compare(table, group).to_batches()
                held = table.filter(pa.array((group == group[-1]) & (table["side"].to_numpy() == 0)))

    return dealt.repartition(*order).sortWithinPartitions(*order, "side").mapInArrow(stream, schema)
