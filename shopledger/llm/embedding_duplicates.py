"""Link vectors of one label whose cosine reaches a threshold.

Unit vectors are turned to their principal axes, so the leading dimensions carry
most of every product. Vectors can only link if their first coordinates are close;
that splits each label into slabs, and a slab meets itself and its neighbours in
tiles. A tile adds up the leading dimensions first. The norms of what is left of
two vectors bound the rest of their product, so pairs that can't reach the
threshold any more are given up early. The others get their exact cosine in
double precision.

Equal vectors are compared once. Defined cases: vectors that are null, zero or
hold null or non-finite components, and vectors without a label, link with
nothing; vectors of different length never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.components import connected_components, local_roots
from shopledger.llm.matching_groups import compare_groups

THRESHOLD = 0.98
FIRST_DIMENSIONS = 8
PROBES_AT_ONCE = 1000
ROUNDING = 1e-9


def _units(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes as columns, strongest first, over all vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            table = pa.table(batch)
            for size in set(table["size"].to_pylist()):
                units = _units(table.filter(pa.compute.equal(table["size"], size))["embedding"], size)
                sums[size] = sums.get(size, 0) + units.T @ units
        for size, total in sums.items():
            at = np.arange(size * size)
            yield pa.RecordBatch.from_pydict({"size": np.full(len(at), size), "at": at, "total": total.ravel()})

    sums = vectors.select("size", "embedding").mapInArrow(products, "size bigint, at bigint, total double")
    table = sums.groupBy("size", "at").agg(F.sum("total").alias("total")).toPandas().sort_values(["size", "at"])
    axes = {}
    for size, part in table.groupby("size"):
        _, columns = np.linalg.eigh(part["total"].to_numpy().reshape(size, size))
        axes[size] = np.ascontiguousarray(columns[:, ::-1])
    return axes


def near_pairs(rows: np.ndarray, probes: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the unit vectors whose cosine is at least ``threshold``."""
    turned_rows, turned_probes = rows @ axes, probes @ axes
    done, size = 0, rows.shape[1]
    products = np.zeros((len(rows), len(probes)))
    while done < size:
        end = min(2 * done or FIRST_DIMENSIONS, size)
        products += turned_rows[:, done:end] @ turned_probes[:, done:end].T
        done = end
        rest = np.outer(np.linalg.norm(turned_rows[:, done:], axis=1), np.linalg.norm(turned_probes[:, done:], axis=1))
        possible = products + rest >= threshold - ROUNDING
        left = np.count_nonzero(possible)
        if left * 50 < possible.size:
            i, j = np.nonzero(possible)
            near = np.einsum("ij,ij->i", rows[i], probes[j]) >= threshold
            return i[near], j[near]
    return np.nonzero(rows @ probes.T >= threshold)


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors linked directly) and ``component_id`` (smallest id reached)."""
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = (
        rows.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding").cast("bigint"))
        .checkpoint()
    )
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(classes))
    width = float(np.sqrt(2 * (1 - threshold)) + ROUNDING)

    def slabs(embeddings: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in embeddings:
            sizes = pa.compute.list_value_length(batch).to_numpy()
            first = np.empty(len(batch))
            for size in np.unique(sizes):
                of_size = sizes == size
                units = _units(pa.chunked_array([batch.filter(pa.array(of_size))]), size)
                first[of_size] = units @ axes.value[size][:, 0]
            yield pa.array(np.floor(first / width).astype(np.int64))

    def compare(table: pa.Table, group: np.ndarray) -> pa.Table:
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        links, left, right = np.zeros(len(ids), dtype=np.int64), [], []
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            first_probe = start + int(np.count_nonzero(side[start:end] == 0))
            if start < first_probe < end:
                size = table["size"][start].as_py()
                units = _units(table["embedding"].slice(start, end - start), size)
                for probe in range(first_probe, end, PROBES_AT_ONCE):
                    some = units[probe - start : min(probe + PROBES_AT_ONCE, end) - start]
                    i, j = near_pairs(units[: first_probe - start], some, axes.value[size], threshold)
                    i, j = i + start, j + probe
                    other = ids[i] != ids[j]
                    np.add.at(links, i[other], copies[j[other]])
                    left.append(i)
                    right.append(j)
        roots = local_roots(len(ids), np.concatenate([*left, edges[:0]]), np.concatenate([*right, edges[:0]]))
        linked = (links > 0) | (ids != ids[roots])
        return pa.table({"a": ids[linked], "b": ids[roots][linked], "links": links[linked]})

    placed = classes.withColumn("slab", F.arrow_udf(slabs, "bigint")("embedding"))
    place = F.array(
        *(F.struct(F.lit(side).alias("side"), (F.col("slab") + step).alias("near")) for side, step in ((0, 0), (1, -1), (1, 0), (1, 1)))
    )
    met = placed.select("id", "copies", "label", "size", "embedding", F.explode(place).alias("at"))
    found = compare_groups(
        met.select("id", "copies", "label", "size", "embedding", "at.*"),
        ["label", "size", "near"],
        "id",
        compare,
        "a bigint, b bigint, links bigint",
    ).checkpoint()
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    grouped = (
        classes.join(linked, "id", "left")
        .join(connected_components(found).withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(grouped, ["label", "embedding"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
