"""Draw the documents that look most like a target collection.

Words, and runs of words if asked for, are hashed into buckets. A bucket that the target
fills more often than the corpus does adds to a document's weight, others take away.
A fixed pseudo-random number of each document is added to its weight, and the highest sums
are drawn: a sample without replacement in proportion to the weights' likelihood ratio.

Texts are hashed many at a time: the distinct words of a batch are grouped by their length in
bytes into matrices, all checksums of a matrix advance column by column, and the buckets are
scattered back to where the words stand.

Defined cases: a null or empty text has no words and weighs 0; rows that share an id share
their random number, and ties between them are settled in any order; extra columns are ignored.
Empty tables give an empty result, or equal chances if only the target is empty.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shopledger.llm.numbering import numbered

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = "2024"
# Texts are hashed in slices of about this many bytes; a longer text is a slice by itself.
SLICE_BYTES = 4_000_000
# Longer features are few and get their checksums one at a time, since a matrix of one row saves nothing.
WIDEST_MATRIX = 200


def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte: its lower-case form, whether words hold it (digits, letters, all beyond ASCII), and its CRC-32 remainder."""
    byte = np.arange(256, dtype=np.uint8)
    lower = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint8)
    in_word = (lower >= 128) | ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57))
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    return lower, in_word, crc


LOWER, IN_WORD, CRC = _byte_tables()


def checksums(features: pa.LargeBinaryArray) -> np.ndarray:
    """The CRC-32 of each feature."""
    _, offsets, data = features.buffers()
    offsets = np.frombuffer(offsets, np.int64)[features.offset : features.offset + len(features) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    found = np.zeros(len(features), np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    for group in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > WIDEST_MATRIX:
            found[group] = [zlib.crc32(data[s : s + length]) for s in starts[group]]
            continue
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in data[np.arange(length)[:, None] + starts[group]]:
            crc = CRC[(crc ^ column) & 255] ^ (crc >> 8)
        found[group] = ~crc
    return found


def _words(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The lower-cased words of all texts in a row, and for each the number of its text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = IN_WORD[data]
    follows = np.zeros(len(data) + 1, bool)  # whether a byte goes on with the word of the byte before it
    follows[1:-1] = inside[1:] & inside[:-1]
    follows[offsets] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    ends = np.flatnonzero(inside & ~follows[1:]) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    return words, np.searchsorted(offsets, starts, side="right") - 1


def hashed_features(texts: pa.LargeBinaryArray, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, of two and so on up to ``longest``: the bucket of each run, and the number of its text."""
    words, owner = _words(texts)
    runs = words
    for size in range(1, longest + 1):
        if size > 1:
            runs = pc.binary_join_element_wise(runs[:-1], words[size - 1 :], pa.scalar(b" ", pa.large_binary()))
        whole = owner[: len(runs)] == owner[size - 1 :]
        coded = runs.dictionary_encode()
        yield (checksums(coded.dictionary) % buckets)[coded.indices.to_numpy()][whole], owner[: len(runs)][whole]
        if len(runs) < 2:
            return


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.LargeBinaryArray]]:
    """The batches in slices of bounded size, and the bytes of each slice's last column."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.num_columns - 1), "").cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            reach = (ends[start - 1] if start else 0) + SLICE_BYTES
            end = max(int(np.searchsorted(ends, reach, side="right")), start + 1)
            yield batch.slice(start, end - start), texts[start:end]
            start = end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of a text column fall into each bucket; only these sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in _slices(batches):
            for found, _ in hashed_features(part, buckets, longest):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        sums[bucket] = n
    return sums


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log likelihood ratio of each bucket, with one added to every count."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def target_weights(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int = LONGEST_RUN) -> DataFrame:
    """For each document its id, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    numbers = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *numbers])
    arrow_schema = to_arrow_schema(schema)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_bucket = shared.value
        for batch, texts in _slices(batches):
            words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
            for size, (found, owner) in enumerate(hashed_features(texts, len(of_bucket), longest)):
                n = np.bincount(owner, minlength=len(texts))
                words += n if size == 0 else 0
                features += n
                sums = np.concatenate([[0], np.cumsum(of_bucket[found])])
                ends = np.cumsum(n)
                weights += sums[ends] - sums[ends - n]
            columns = [batch.column(0), *map(pa.array, (words, features, weights))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow_schema, strict=True)], schema=arrow_schema)

    return docs.select(id_col, text_col).mapInArrow(weigh, schema)


def fixed_noise(id_col: str, seed: str = SEED) -> Column:
    """A Gumbel-distributed number in thousandths that depends on seed and id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document with its ``score``, and ``rank`` from 1 if it is drawn.

    Drawn are ``percent`` of the documents with ``least_words`` or more, highest scores
    first, ties to the smaller id.
    """
    gains = bucket_gains(
        bucket_counts(docs.select(text_col), buckets, longest), bucket_counts(target.select("text"), buckets, longest)
    )
    # Written first: the ranges of a global order are found by an extra pass, which shall not read the texts again.
    weights = target_weights(docs, gains, id_col, text_col, longest).checkpoint()
    scored = weights.withColumn("score", F.col("weight") + fixed_noise(id_col))
    allowed = F.col("n_words") >= least_words
    ordered = numbered(scored, [allowed.desc(), F.col("score").desc(), F.col(id_col).asc()])
    drawn = ordered.agg(F.count_if(allowed)).first()[0] * percent // 100
    return ordered.withColumn("rank", F.when(F.col("position") < drawn, F.col("position") + 1)).drop("position")
