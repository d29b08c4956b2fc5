"""Tell the language of a text by prediction by partial matching.

Each language has a tree of byte contexts up to two bytes deep. A context
predicts the next byte by its counts and passes unseen bytes to the next shorter
context at the price of an escape. With the counts frozen after training, the
code length of a byte depends on its context alone, so each context that occurs
becomes one row of exact code lengths. The language that codes a text in the
fewest bits wins.

Defined cases: a null text, and one without a letter, is ``und`` with score 0;
equal code lengths go to the first language by name; without training texts
every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.sampling import sample_per_class

UNDETERMINED = "und"
# Training texts of each language.
MOST_TEXTS = 1500
CHUNK = 1 << 18

_LETTER = regex.compile(r"\p{L}")
_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def _windows(data: bytes) -> np.ndarray:
    """Each byte with the two before it, as one number."""
    b = np.frombuffer(data, dtype=np.uint8).astype(np.int32)
    return (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]


class ContextTrees:
    """Code lengths in bits: ``bits[node[c], byte, language]`` for the two-byte context ``c``."""

    def __init__(self, languages: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language the three-byte windows seen (sorted) and how often."""
        self.languages = languages
        contexts = np.unique(np.concatenate([np.unique(codes >> 8) for codes, _ in counts.values()]))
        # Nodes: the empty context, one for each last byte, then the two-byte contexts seen.
        self.node = (1 + (np.arange(1 << 16) & 255)).astype(np.int32)
        self.node[contexts] = 257 + np.arange(len(contexts))
        self.bits = np.empty((257 + len(contexts), 256, len(languages)), dtype=np.float32)
        for at, language in enumerate(languages):
            codes, times = counts[language]
            deep = np.zeros((len(contexts), 256))
            deep[np.searchsorted(contexts, codes >> 8), codes & 255] = times
            short = np.zeros((256, 256))
            np.add.at(short, ((codes >> 8) & 255, codes & 255), times)
            root = _escaped(short.sum(axis=0)[None], np.full((1, 256), 1 / 256))
            single = _escaped(short, root)
            double = _escaped(deep, single[contexts & 255])
            self.bits[:, :, at] = -np.log2(np.concatenate([root, single, double]))
        self.bits = self.bits.reshape(-1, len(languages))

    def code_lengths(self, data: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        b = np.frombuffer(data, dtype=np.uint8).astype(np.int32)
        nodes = np.empty(min(len(b), 2), dtype=np.int32)
        nodes[:1] = 0
        nodes[1:] = 1 + b[:1]
        total = self.bits[nodes * 256 + b[:2]].sum(axis=0, dtype=np.float64)
        for start in range(2, len(b), CHUNK):
            end = min(start + CHUNK, len(b))
            nodes = self.node[(b[start - 2 : end - 2] << 8) | b[start - 1 : end - 1]]
            total += self.bits[nodes * 256 + b[start:end]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text.encode())
        best = int(np.argmin(bits))
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of all bytes: seen ones by count, an escape for each distinct byte seen."""
    distinct = (counts > 0).sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True) + distinct
    return np.where(total > 0, (counts + distinct * shorter) / np.maximum(total, 1), shorter)


def learn_contexts(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_texts: int = MOST_TEXTS,
) -> ContextTrees:
    """Count byte contexts over about ``most_texts`` texts of each language; rows without text or language are left out."""
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = sample_per_class(known.where("text is not null and lang is not null"), "lang", "id", most_texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            for language in set(table["lang"].to_pylist()):
                texts = table.filter(pa.compute.equal(table["lang"], language))["text"].to_pylist()
                windows = [_windows(data) for data in map(str.encode, texts) if len(data) > 2]
                codes, times = np.unique(np.concatenate([np.empty(0, np.int32), *windows]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(codes), "code": codes, "times": times})

    counted = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, code int, times bigint")
        .groupBy("lang", "code")
        .agg(F.sum("times").alias("times"))
        .toArrow()
        .to_pandas()
        .sort_values(["lang", "code"])
    )
    counts = {lang: (g["code"].to_numpy(), g["times"].to_numpy()) for lang, g in counted.groupby("lang")}
    return ContextTrees(sorted(counts), counts) if counts else _untrained()


def _untrained() -> ContextTrees:
    trees = ContextTrees.__new__(ContextTrees)
    trees.languages = []
    return trees


def predicted_language(spark: SparkSession, text: Column, trees: ContextTrees) -> Column:
    """A struct of the predicted language and its share of the likelihood of all languages."""
    shared = spark.sparkContext.broadcast(trees)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [shared.value.predict(t) for t in batch.to_pylist()]
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], type=_PREDICTION)

    return F.arrow_udf(predict, "struct<lang:string,score:double>")(text)
