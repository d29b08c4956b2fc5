"""Find near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set when more than half of the text's word shingles have it
set in their hash. Documents link when their fingerprints differ in at most
``distance`` bits.

Candidates come from the general pigeonhole principle. The bits are split into
groups, correlated bits together. If each group has a threshold and the
thresholds plus one add up to more than ``distance``, then linked fingerprints
are within the threshold in at least one group. Which groups and thresholds to
use is decided by dynamic programming on the number of candidates that the bit
statistics of all fingerprints predict. Candidates are then compared in full.

Defined cases: a text with fewer words than a shingle is one shingle; a text
without words, and a null text, has fingerprint zero and links like any other;
equal fingerprints are compared once; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.components import connected_components, local_roots
from shopledger.llm.matching_groups import compare_groups

SHINGLE_WORDS = 3
DISTANCE = 3
HASH_SEED = 42
# Comparisons made at once.
CHUNK = 1 << 20


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total, counts = 0, np.zeros(64, dtype=np.int64)
    while chunk := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in itertools.islice(shingles, CHUNK)]:
        counts += _bits(np.array(chunk, dtype="<u8")).sum(axis=0, dtype=np.int64)
        total += len(chunk)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""

    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [_fingerprint(t or b"", shingle_words) for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(found, type=pa.int64())

    return F.arrow_udf(fingerprints, "bigint")(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have each pair of bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((64, 64))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            rows += len(bits)
            both += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"at": np.arange(4097), "n": np.append(both.ravel(), rows).astype(np.int64)})

    sums = prints.select("fp").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    table = np.zeros(4097)
    for at, n in sums.collect():
        table[at] = n
    return int(table[-1]), table[:-1].reshape(64, 64)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _correlated_groups(both: np.ndarray, rows: int, groups: int) -> list[list[int]]:
    """Bits in groups of nearly equal size; each group grows by the bit that correlates most with it."""
    share = np.diag(both) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(64)), []
    for size in [64 // groups + (i < 64 % groups) for i in range(groups)]:
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(related[np.ix_(group, left)].sum(axis=0)))))
        out.append(group)
    return out


def plan_thresholds(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups and their thresholds with the fewest expected candidates and probes."""
    rows = max(rows, 1)
    share = np.diag(both) / rows
    differ = 2 * share * (1 - share)
    best_cost, best = np.inf, []
    for groups in range(1, distance + 2):
        # plans[needed]: the cheapest choice for the groups so far, with thresholds plus one adding up to ``needed``.
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in _correlated_groups(both, rows, groups):
            within = np.zeros(distance + 2)
            within[0] = 1
            for bit in bits:
                within[1:] = within[1:] * (1 - differ[bit]) + within[:-1] * differ[bit]
                within[0] *= 1 - differ[bit]
            longer = dict(plans)
            for threshold in range(distance + 1):
                probes = sum(_choose(len(bits), k) for k in range(threshold + 1))
                cost = rows * (1 + probes) * 20 + rows * rows * within[: threshold + 1].sum()
                for needed, (before, chosen) in plans.items():
                    total = needed + threshold + 1
                    if total <= distance + 1 and before + cost < longer.get(total, (np.inf,))[0]:
                        longer[total] = (before + cost, [*chosen, (bits, threshold)])
            plans = longer
        cost, chosen = plans.get(distance + 1, (np.inf, []))
        if cost < best_cost:
            best_cost, best = cost, chosen
    return best


def _choose(n: int, k: int) -> int:
    return len(list(itertools.combinations(range(n), k)))


def _signed(bits: Iterable[int]) -> int:
    number = sum(1 << b for b in bits)
    return number - (1 << 64) if number >> 63 else number


def _links(table: pa.Table, group: np.ndarray, distance: int) -> pa.Table:
    """Each row and probe with the smallest one it reaches over pairs within ``distance`` bits."""
    prints, ids, is_row = table["fp"].to_numpy(), table["id"].to_numpy(), table["side"].to_numpy() == 0
    first = np.searchsorted(group, group)
    rows_in = np.bincount(group, weights=is_row).astype(np.int64)[group]
    probes = np.flatnonzero(~is_row & (rows_in > 0))
    found = [np.empty((2, 0), dtype=np.int64)]
    ends = np.cumsum(rows_in[probes])
    start = 0
    while start < len(probes):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + CHUNK)))
        some = probes[start:end]
        many = rows_in[some]
        right = np.repeat(some, many)
        left = np.repeat(first[some], many) + np.arange(len(right)) - np.repeat(np.cumsum(many) - many, many)
        near = np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64)) <= distance
        found.append(np.stack([left[near], right[near]]))
        start = end
    left, right = np.concatenate(found, axis=1)
    roots = local_roots(len(ids), left, right)
    linked = ids != ids[roots]
    return pa.table({"a": ids[linked], "b": ids[roots][linked]})


def _keys(plan: list[tuple[list[int], int]]) -> Iterator[Column]:
    """For each bit group, the key of a fingerprint as a row (side 0) and as probes for all keys in reach (side 1)."""
    for part, (bits, threshold) in enumerate(plan):
        flips = [_signed(c) for k in range(threshold + 1) for c in itertools.combinations(bits, k)]
        own = F.col("fp").bitwiseAND(F.lit(_signed(bits)).cast("bigint"))
        as_keys = [(F.lit(0), own), *((F.lit(1), own.bitwiseXOR(F.lit(flip).cast("bigint"))) for flip in flips)]
        yield F.array(*(F.struct(side.alias("side"), F.lit(part).alias("part"), k.alias("key")) for side, k in as_keys))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """One row per document: its id, its fingerprint ``fp`` and ``component_id``, the smallest id it reaches."""
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("id").alias("id")).checkpoint()
    plan = plan_thresholds(*bit_statistics(classes), distance)

    keyed = classes.select("id", "fp", F.explode(F.concat(*_keys(plan))).alias("at")).select("id", "fp", "at.*")
    links = compare_groups(keyed, ["part", "key"], "id", lambda t, g: _links(t, g, distance), "a bigint, b bigint")
    found = connected_components(links).withColumnRenamed("node", "id")
    groups = classes.join(found, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
