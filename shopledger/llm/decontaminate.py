"""Remove benchmark passages from documents.

Test items become one suffix automaton over normalised words. Every document
streams through it once, tracking the longest match that ends at each word. A
match is a leak when it reaches ``window`` words, or when it covers the whole of
a shorter item.

Texts are compared as lower-case words of ASCII letters, digits and all
characters beyond ASCII; everything else separates words.

Defined cases: a null or empty text has no words and no leaks; a null or empty
item matches nothing; repeated items count once; an item without an id still marks
words but is not named. Other columns of the documents stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Item words in one automaton (about 1 KB each in a Python worker); larger benchmarks take several passes.
BLOCK_WORDS = 200_000
PAIR_BITS = 22

LEAKS = "struct<n_words:bigint, spans:array<struct<start:bigint,end:bigint>>, items:array<string>, text:string>"

_SEPARATED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(_SEPARATED).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items that own each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: dict[tuple[int, int], int] = {}
        self.link, self.length = [0], [0]
        outgoing: list[list[int]] = [[]]
        coded = []
        for name, item in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in item]
            if codes:
                coded.append((name, codes))
                last = 0
                for code in codes:
                    last = self._extend(last, code, outgoing)
        self.shortest = min([window, *(len(codes) for _, codes in coded)])
        self.owners: dict[int, set] = {}
        self.whole: dict[int, dict[int, set]] = {}
        for name, codes in coded:
            state = 0
            for at, code in enumerate(codes):
                state = self.next[state, code]
                if at + 1 >= window:
                    self.owners.setdefault(self._holding(state, window), set()).add(name)
            if len(codes) < window:
                self.whole.setdefault(self._holding(state, len(codes)), {}).setdefault(len(codes), set()).add(name)
        self.pairs = np.zeros(1 << PAIR_BITS, dtype=bool)
        for _, codes in coded:
            self.pairs[_pair_slots(np.array(codes, dtype=np.int64))] = True

    def _extend(self, last: int, code: int, outgoing: list[list[int]]) -> int:
        """Append one word after ``last``; states are shared between items."""
        nxt, link, length = self.next, self.link, self.length

        def clone(parent: int, target: int) -> int:
            link.append(link[target])
            length.append(length[parent] + 1)
            copy = len(link) - 1
            outgoing.append(list(outgoing[target]))
            for c in outgoing[target]:
                nxt[copy, c] = nxt[target, c]
            link[target] = copy
            while nxt.get((parent, code)) == target:
                nxt[parent, code] = copy
                if parent == 0:
                    break
                parent = link[parent]
            return copy

        if (last, code) in nxt:
            target = nxt[last, code]
            return target if length[target] == length[last] + 1 else clone(last, target)
        link.append(0)
        length.append(length[last] + 1)
        outgoing.append([])
        new = len(link) - 1
        state = last
        while (state, code) not in nxt:
            nxt[state, code] = new
            outgoing[state].append(code)
            if state == 0:
                return new
            state = link[state]
        target = nxt[state, code]
        link[new] = target if length[target] == length[state] + 1 else clone(state, target)
        return new

    def _holding(self, state: int, size: int) -> int:
        """The state on the suffix chain that holds the last ``size`` words."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def leaks(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged half-open word spans that items cover, and the ids of those items."""
        spans: list[tuple[int, int]] = []
        found: set = set()
        known = self.vocabulary.get
        codes = np.fromiter((known(w, 0) for w in text_words), dtype=np.int64, count=len(text_words))
        for start, end in self._runs(codes):
            self._stream(codes[start:end].tolist(), start, spans, found)
        return _merged(spans), found

    def _runs(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches in which every word, and every pair of neighbours, may occur in an item."""
        if len(codes) < self.shortest:
            return
        if self.shortest == 1:
            ends = np.flatnonzero(codes == 0)
        else:
            fits = self.pairs[_pair_slots(codes)] & (codes[:-1] > 0) & (codes[1:] > 0)
            ends = np.flatnonzero(~fits)
        edges = np.concatenate(([-1], ends, [len(codes) - (self.shortest > 1)]))
        for i in np.flatnonzero(np.diff(edges) >= max(self.shortest, 2 - (self.shortest == 1))):
            yield int(edges[i]) + 1, int(edges[i + 1]) + (self.shortest > 1)

    def _stream(self, codes: list[int], offset: int, spans: list[tuple[int, int]], found: set) -> None:
        nxt, link, length, window = self.next, self.link, self.length, self.window
        state = size = 0
        for at, code in enumerate(codes, offset + 1):
            while state and (state, code) not in nxt:
                state = link[state]
                size = length[state]
            if (state, code) not in nxt:
                continue
            state = nxt[state, code]
            size += 1
            if size >= window:
                spans.append((at - size, at))
                found |= self.owners[self._holding(state, window)]
            above = state if self.whole else 0
            while above:
                for k, names in self.whole.get(above, {}).items():
                    if k <= size:
                        spans.append((at - k, at))
                        found |= names
                above = link[above]


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    return (codes[:-1] * 40_503 + codes[1:]) & ((1 << PAIR_BITS) - 1)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given word spans; what separates them from their neighbours stays."""
    if not spans:
        return text
    at = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_SEPARATED))]
    kept, done = [], 0
    for start, end in spans:
        kept.append(text[done : at[start][0]])
        done = at[end - 1][1]
    return b"".join([*kept, text[done:]])


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        item = words((row[1] or "").encode())
        block.append((row[0], item))
        size += len(item)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _scanner(automaton, cleaned: bool):
    @F.arrow_udf(LEAKS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        items = automaton.value
        for texts, earlier in batches:
            out = []
            for text, before in zip(texts.cast(pa.binary()).to_pylist(), earlier.to_pylist(), strict=True):
                text_words = words(text or b"")
                spans, found = items.leaks(text_words)
                if before:
                    spans = _merged(spans + [(s["start"], s["end"]) for s in before["spans"]])
                    found |= set(before["items"])
                out.append(
                    {
                        "n_words": len(text_words),
                        "spans": [{"start": s, "end": e} for s, e in spans],
                        "items": sorted(found - {None}),
                        "text": _without(text, spans).decode() if cleaned and text is not None else None,
                    }
                )
            yield pa.array(out, type=_LEAKS_ARROW)

    return scan


_LEAKS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
        ("text", pa.string()),
    ]
)


def _with_leaks(docs, benchmark, column, text_col, item_col, item_text_col, window, cleaned) -> DataFrame:
    earlier: Column = F.lit(None).cast(LEAKS)
    for n, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        if n:
            docs = docs.checkpoint()
            earlier = F.col(column)
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        docs = docs.withColumn(column, _scanner(automaton, cleaned)(F.col(text_col), earlier))
    return docs


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str = "leaks",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Add a struct column: word count, leaked word spans and the items (sorted as strings) they come from."""
    return _with_leaks(docs, benchmark, column, text_col, item_col, item_text_col, window, cleaned=False)


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The same documents with every leaked span cut out of the text."""
    out = _with_leaks(docs, benchmark, "__leaks", text_col, item_col, item_text_col, window, cleaned=True)
    return out.withColumn(text_col, F.col("__leaks.text")).drop("__leaks")
