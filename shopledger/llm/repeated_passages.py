"""Remove passages that also occur earlier in the collection, byte for byte.

A byte goes when a string of ``length`` bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one. All strings are judged
on the input, not on what is left.

Each string of ``length`` bytes is named by the smallest hash of the short strings
inside it, so equal strings have equal names wherever they stand. Neighbouring
strings mostly share their name and form a run, and only runs are shuffled:

1. Runs of one name that are equal as a whole are settled at once. The first of
   them stays, the strings of all others are repeats.
2. Where different runs share a name, the first of each kind stay open. They are cut
   into smaller runs, named by longer short strings, and settled in the same way.
3. The strings of runs that are open even then are compared one by one.

Defined cases: a null or empty text has no bytes; shorter texts stay whole; rows that
share an id are told apart, and ordered, by a hash of their text; fully repeated rows
count as one document, so they don't remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LENGTH = 100
# Bytes of the short strings that name a run: at first, and for runs that stay open.
NAMED_BY = 48
NAMED_CLOSER_BY = 90
STRING = ("name", "hash", "start", "strings", "settled")
RUN = ("name", "hash", "start", "strings", "doubled")
# Bytes hashed at once.
CHUNK = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, size=256, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_FORWARD = _powers(_MULTIPLIER, CHUNK + (1 << 10))
_BACK = _powers(pow(_MULTIPLIER, -1, 1 << 64), CHUNK + (1 << 10))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch follows by one subtraction."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * _FORWARD[: len(data)])))


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Position-independent, mixed hashes of stretches."""
    found = (sums[ends] - sums[starts]) * _BACK[: len(sums)][starts]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    return found


def _chunks(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts that together hold every string of ``length`` bytes once."""
    for start in range(0, len(data) - length + 1, CHUNK - length):
        yield start, data[start : start + CHUNK - 1]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def runs(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int, named_by: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Name, hash, start and number of strings of each run, and whether it may repeat itself.

    Only strings that start in one of the sorted, disjoint ranges ``first`` to ``last`` count. Runs end with their range.
    """
    width = length - named_by + 1
    for offset, part in _chunks(data, length):
        count = len(part) - length + 1
        ranges = slice(np.searchsorted(last, offset, side="right"), np.searchsorted(first, offset + count))
        low, high = first[ranges] - offset, last[ranges] - offset
        if not len(low):
            continue
        sums = _sums(part)
        short = _hashes(sums, slice(0, len(part) - named_by + 1), slice(named_by, len(part) + 1))
        names = _sliding(np.minimum, short, width)
        new = np.concatenate(([True], names[1:] != names[:-1]))
        edges = np.concatenate((low, high))
        new[edges[(edges >= 0) & (edges < count)]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], count)
        at = np.searchsorted(low, starts, side="right") - 1
        inside = (at >= 0) & (starts < high[at])
        starts, ends = starts[inside], ends[inside]
        # A name that comes from two places next to each other may stand for equal strings of one run.
        edge = np.zeros(width - 1, dtype=np.uint64)
        sources = short[short == _sliding(np.maximum, np.concatenate((edge, names, edge)), width)]
        doubled = np.isin(names[starts], sources[1:][sources[1:] == sources[:-1]])
        yield names[starts], _hashes(sums, starts, ends + length - 1), starts + offset, ends - starts, doubled


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings at the given places, in ascending order."""
    found = np.empty(len(starts), dtype=np.uint64)
    for offset, part in _chunks(data, length):
        here = slice(*np.searchsorted(starts, (offset, offset + len(part) - length + 1)))
        if here.start < here.stop:
            at = starts[here] - offset
            found[here] = _hashes(_sums(part), at, at + length)
    return found


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, where each text begins, and its size."""
    values = texts.to_pylist()
    sizes = np.array([len(v) for v in values], dtype=np.int64)
    return np.frombuffer(b"".join(values), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def _listed(lists: pa.Array, *fields: str) -> tuple[np.ndarray, ...]:
    """The row of each list entry, and its fields."""
    entries = lists.flatten()
    rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    return rows, *(pc.struct_field(entries, f).to_numpy(zero_copy_only=False) for f in fields)


def _found(batch: pa.RecordBatch, begins: np.ndarray, columns: tuple[str, ...], values: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """Rows for what was found in the joined texts, with ``start`` counted from the start of its text."""
    table = dict(zip(columns, values, strict=True))
    at = np.searchsorted(begins, table["start"], side="right") - 1
    table["start"] = table["start"] - begins[at]
    for name in ("name", "hash"):
        table[name] = table[name].view(np.int64)
    rows = pa.array(at)
    return pa.RecordBatch.from_pydict({"id": batch.column(0).take(rows), "version": batch.column(1).take(rows)} | table)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The maximal stretches that the spans of each text cover (touching ones join), and the bytes outside them."""
    data, begins, sizes = _joined(texts)
    rows, start, end = _listed(spans, "start", "end")
    # One place between texts keeps the last stretch of one from touching the first of the next.
    apart = begins + np.arange(len(begins))
    order = np.argsort(apart[rows] + start)
    rows, start, end = rows[order], start[order], end[order]
    reach = np.maximum.accumulate(apart[rows] + end)
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (apart[rows] + start)[1:] > reach[:-1]
    opens = np.flatnonzero(new)
    rows, start = rows[opens], start[opens]
    end = reach[np.append(opens[1:], len(new)) - 1] - apart[rows] if len(opens) else end[opens]

    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[begins[rows] + start] += 1
    change[begins[rows] + end] -= 1
    kept = data[np.cumsum(change[:-1], dtype=np.int8) == 0]
    left = sizes - np.bincount(rows, weights=end - start, minlength=len(sizes)).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(left))).astype(np.int32)
    edges = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(sizes))))).astype(np.int32)
    stretches = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array(edges), stretches),
            pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(kept)]),
        ],
        ["spans", "kept"],
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For documents ``id``, ``version``, ``text`` (binary): the byte spans ``start``, ``end`` that occur earlier."""

    run = "id bigint, version bigint, name bigint, hash bigint, start bigint, strings bigint, doubled boolean"
    string = "id bigint, version bigint, name bigint, hash bigint, start bigint, strings bigint, settled boolean"
    place = F.struct("id", "version", "start")
    named = Window.partitionBy("name")
    alike = Window.partitionBy("name", "hash").orderBy("id", "version", "start")

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begins, sizes = _joined(batch.column(2))
            long = sizes >= length
            first, last = begins[long], (begins + sizes)[long] - length + 1
            for found in runs(data, first, last, length, NAMED_BY):
                yield _found(batch, begins, RUN, found)

    def find_closer_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begins, _ = _joined(batch.column(2))
            rows, start, strings = _listed(batch.column(3), "start", "strings")
            first = begins[rows] + start
            order = np.argsort(first)
            for found in runs(data, first[order], (first + strings)[order], length, NAMED_CLOSER_BY):
                yield _found(batch, begins, RUN, found)

    def find_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every single string of the open runs, and the repeated runs as they are."""
        for batch in batches:
            data, begins, _ = _joined(batch.column(2))
            rows, start, *values = _listed(batch.column(3), "start", "name", "hash", "strings", "repeat")
            start = begins[rows] + start
            order = np.argsort(start)
            start, name, hashes, strings, repeat = (v[order] for v in (start, *values))
            yield _found(batch, begins, STRING, tuple(v[repeat] for v in (name, hashes, start, strings, repeat)))
            start, name, strings = (v[~repeat] for v in (start, name, strings))
            before = np.cumsum(strings) - strings
            single = np.repeat(start - before, strings) + np.arange(strings.sum())
            one, settled = np.ones(len(single), dtype=np.int64), np.zeros(len(single), dtype=bool)
            yield _found(batch, begins, STRING, (np.repeat(name, strings), string_hashes(data, single, length), single, one, settled))

    def settle(found: DataFrame) -> DataFrame:
        """Runs that repeat an earlier one as a whole, and those that stay open."""
        # The wider window comes first, so that both share its shuffle.
        return (
            found.withColumn("mixed", F.min("hash").over(named) != F.max("hash").over(named))
            .withColumn("repeat", place != F.first(place).over(alike))
            .where("repeat or mixed or doubled")
            .select("id", "version", "name", "hash", "start", "strings", "repeat")
        )

    def texts_with(found: DataFrame, *fields: str) -> DataFrame:
        listed = found.groupBy("id", "version").agg(F.collect_set(F.struct(*fields)).alias("runs"))
        # An outer join, as in remove_repeats, so all share one shuffle of the texts.
        return docs.join(listed, ["id", "version"], "left").select("id", "version", "text", "runs")

    whole = settle(docs.mapInArrow(find_runs, run)).drop("hash").checkpoint()
    closer = settle(texts_with(whole.where("not repeat"), "start", "strings").mapInArrow(find_closer_runs, run))
    # Repeated runs travel with the single strings, so that the runs are found once.
    single = (
        texts_with(closer, "name", "hash", "start", "strings", "repeat")
        .mapInArrow(find_strings, string)
        .withColumn("repeat", F.col("settled") | (place != F.first(place).over(alike)))
    )
    end = (F.col("start") + F.col("strings") + length - 1).alias("end")
    first, second = (found.where("repeat").select("id", "version", "start", end) for found in (whole, single))
    return first.union(second)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: its id, bytes, removed spans (start, end) and the bytes that stay, as binary."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    spans = repeated_spans(rows, length)
    listed = spans.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield _without(texts, found)

    result = F.arrow_udf(cut, "struct<spans:array<struct<start:bigint,end:bigint>>,kept:binary>")
    joined = rows.join(listed, ["id", "version"], "left").withColumn("cut", result("text", "spans"))
    return joined.select(
        F.col("id").alias(id_col), F.length("text").cast("bigint").alias("n_bytes"), "cut.spans", "cut.kept"
    )
