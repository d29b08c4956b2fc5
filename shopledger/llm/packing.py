"""Pack documents into training sequences of fixed size with little padding.

A document becomes its token ids and a closing separator. Documents longer than
a window are first cut into full windows; what remains is packed best fit
decreasing: the longest piece first, each into the open window with the least
room that still holds it. A segment tree over remaining capacity finds that window.

Windows left with much room are cut at powers of two, because a sequence of such
a length needs no padding.

Every task packs its own input partition in pools of ``POOL_TOKENS``, so memory is
bounded and nothing is shuffled. Sequence ids are unique over all partitions.

Defined cases: a null or empty text is just the separator; repeated documents are
packed once each; an empty table gives no sequences.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SEQUENCE = 1024
SEPARATOR = 0
POOL_TOKENS = 8_000_000
# Windows with more free room than this are cut at powers of two.
MOST_PADDING = 32
# Distinct words whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 1_000_000

# Where byte-level BPE vocabularies of this family split a text before merging.
_PARTS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class WordwiseTokenizer:
    """Token ids of whole texts, remembering those of blank-led words.

    A byte-level BPE splits before a single blank, and between letters and closing
    punctuation, so those parts can be encoded by themselves. Texts with runs of
    blanks or with no-break spaces, which may share tokens, are encoded whole, as are texts
    that spell out an added token such as an end-of-text mark.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Ids of words after a blank, and of parts that stand by themselves.
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        # The printable character that stands for each byte in the vocabulary.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self.shown = {b: chr(256 + at) for at, b in enumerate(others)}
        self.table = str.maketrans({chr(b): shown for b, shown in self.shown.items()})
        self.model = self.tokenizer.model

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode(self, part: str) -> bytes:
        """Ids of one part as the vocabulary splits texts, a leading blank included."""
        if part.isascii() and part.isprintable():
            shown = part.replace(" ", self.shown[32])
        else:
            shown = part.encode().decode("latin-1").translate(self.table)
        return array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()

    def _learn(self, known: dict[str, bytes], key: str, piece: str) -> bytes:
        """Ids of a piece that ``known`` lacks; its words and marks are remembered by themselves."""
        parts = [piece] if key.isalpha() else _PARTS.findall(piece)
        if len(parts) > 1:
            ids = b"".join([self._after_blank(p[1:]) if p[0] == " " and len(p) > 1 else self._bare(p) for p in parts])
        else:
            ids = self._encode(piece)
        if len(known) < REMEMBERED:
            known[key] = ids
        return ids

    def _after_blank(self, word: str) -> bytes:
        return self.words.get(word) or self._learn(self.words, word, " " + word)

    def _bare(self, part: str) -> bytes:
        return self.parts.get(part) or self._learn(self.parts, part, part)

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if "  " in text or "\xa0" in text or any(token in text for token in self.added):
            return self._whole(text)
        words = text.split(" ")
        found = list(map(self.words.get, words))
        found[0] = self._bare(words[0])
        if None in found:
            found = [self._after_blank(word) if ids is None else ids for word, ids in zip(words, found, strict=True)]
        return b"".join(found)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordwiseTokenizer:
    """One tokenizer for all tasks of a worker process, so that each word is looked up once, not once a task."""
    return WordwiseTokenizer(definition)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that knows which capacities occur."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.some = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.some[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, least: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room that is at least ``least``, and its room."""
        node = least + self.leaves
        while not self.some[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Windows as lists of piece numbers; no piece may be longer than ``size``."""
    open_windows, windows = OpenWindows(size), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = open_windows.take_tightest(lengths[piece]) or (len(windows), size)
        if window == len(windows):
            windows.append([])
        windows[window].append(piece)
        if room > lengths[piece]:
            open_windows.put(window, room - lengths[piece])
    return windows


def _cut_at_powers_of_two(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The same tokens as several sequences, each as long as a power of two."""
    left = sum(length for _, _, length in window)
    pieces = window[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            doc, start, length = pieces.pop()
            if length > room:
                pieces.append((doc, start + room, length - room))
                length = room
            sequence.append((doc, start, length))
            room -= length
        yield sequence


def pack_pool(lengths: list[int], size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every token of the given documents once."""
    pieces = []
    for doc, length in enumerate(lengths):
        full = length - length % size
        yield from ([(doc, start, size)] for start in range(0, full, size))
        if length > full:
            pieces.append((doc, full, length - full))
    for window in best_fit_decreasing([p[2] for p in pieces], size):
        filled = [pieces[i] for i in window]
        if size - sum(p[2] for p in filled) > MOST_PADDING:
            yield from _cut_at_powers_of_two(filled)
        else:
            yield filled


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE,
) -> DataFrame:
    """One row per piece: its document, start, length and ids, and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers; ``doc_tokens`` counts the
    whole document with its separator.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        sequence_id = TaskContext.get().partitionId() << 40
        names: list = []
        ids: list[bytes] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows = []
            for sequence in pack_pool([len(i) // 4 for i in ids], size):
                offset = 0
                for doc, start, length in sequence:
                    part = ids[doc][4 * start : 4 * (start + length)]
                    rows.append((names[doc], start, length, part, len(ids[doc]) // 4, sequence_id, offset))
                    offset += length
                sequence_id += 1
                if len(rows) >= 4096:
                    yield _batch(rows, arrow_schema)
                    rows = []
            if rows:
                yield _batch(rows, arrow_schema)

        pooled = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(name)
                ids.append(tokenizer.ids(text or "") + SEPARATOR.to_bytes(4, "little"))
                pooled += len(ids[-1]) // 4
                if pooled >= POOL_TOKENS:
                    yield from packed()
                    names, ids, pooled = [], [], 0
        yield from packed()

    return docs.select(id_col, text_col).mapInArrow(pack_partition, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
    )
