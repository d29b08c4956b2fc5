"""Score texts for toxicity with a support vector machine over a string kernel.

Two words are similar when they share subsequences of three letters; each letter
that a subsequence skips makes it count less, and other characters don't count at
all. Inserted characters, spelled-out words and changed endings therefore leave an insult recognisable. Landmark words
span the kernel (Nyström), and a linear machine separates the insults of toxic
texts from the words of clean ones.

Only whole texts are labelled, so training takes turns. Each toxic text offers the
words that look worse than those of nearly all clean texts, at least one, and the
words that toxic texts share. Clean texts offer their worst words of every turn and
some others. A text is as toxic as its worst word; a logistic curve turns that into
a probability.

Since the machine is linear in the subsequences, it folds into one weight for each
of them, and whole texts are scored by table look-ups.

Defined cases: a null or empty text scores like a text without letters; without
both toxic and clean training texts nothing is learned and every text scores 0; rows
without a label are not learned from.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.sampling import sample_per_class

# Training texts of each class, and their greatest length.
MOST_TEXTS = 2000
LONGEST_TEXT = 20_000
# Texts with this score or more are taken for toxic.
REJECTED = 0.3
LANDMARKS = 80
ROUNDS = 6
ALPHABET = 64
DECAY = 0.6
SPAN = 5
CHUNK = 1 << 18

_GAPS = [(first, last) for last in range(2, SPAN) for first in range(1, last)]
_BLANK = 255


class Letters:
    """Numbers for all letters; what is no letter is skipped.

    The commonest letters of the training texts have a number each. All others are dealt out over the same numbers,
    so a script the training texts lack is read too.
    """

    def __init__(self, texts: list[str]):
        often = Counter()
        for text in texts:
            often.update(text.lower())
        common = [c for c, _ in often.most_common() if c.isalpha()][: ALPHABET - 1]
        self.codes = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
        for point in range(sys.maxunicode + 1):
            character = chr(point)
            if character.isalpha():
                self.codes[point] = 1 + point * 40_503 % 65_521 % (ALPHABET - 1)
            elif character.isspace():
                self.codes[point] = _BLANK
        for number, letter in enumerate(common, 1):
            self.codes[ord(letter)] = number

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the letters alone and of the word each belongs to, then the word number of every character."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
        codes = self.codes[points]
        blank = codes == _BLANK
        # Single characters with blanks between them, on one line, spell out one word.
        edge = np.concatenate(([True], blank, [True]))
        single = edge[:-2] & ~blank & edge[2:]
        spelled = np.zeros(len(codes), dtype=bool)
        spelled[1:-1] = blank[1:-1] & (points[1:-1] != 10) & single[:-2] & single[2:]
        words = np.cumsum(blank & ~spelled)
        letters = np.flatnonzero((codes > 0) & ~blank)
        return codes[letters].astype(np.int32), words[letters], words


def _pieces(text: str) -> Iterator[str]:
    """The text in parts of bounded length, cut at blanks where there are any."""
    start = 0
    while len(text) - start > CHUNK:
        end = text.rfind(" ", start + 1, start + CHUNK)
        end = end if end > 0 else start + CHUNK
        yield text[start:end]
        start = end
    yield text[start:]


def _word_sizes(word: np.ndarray, words: int = 0) -> np.ndarray:
    return np.bincount(word, minlength=words)


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Kernel norm of words with that many different letters."""
    squares = sum(np.maximum(sizes - last, 0) * DECAY ** (2 * last + 2) for _, last in _GAPS)
    return np.sqrt(np.maximum(squares, DECAY**6))


def subsequences(codes: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, subsequence number and weight of every three letters within ``SPAN`` characters of one word."""
    words, found, weights = [], [], []
    for first, last in _GAPS:
        size = max(len(codes) - last, 0)
        a, b, c = codes[:size], codes[first : first + size], codes[last:]
        kept = np.flatnonzero(word[:size] == word[last:])
        words.append(word[kept])
        found.append((a[kept] * ALPHABET + b[kept]) * ALPHABET + c[kept])
        weights.append(np.full(len(kept), DECAY ** (last + 1)))
    return np.concatenate(words), np.concatenate(found), np.concatenate(weights)


def word_scores(codes: np.ndarray, word: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The sum of subsequence weights of each word, over its norm."""
    at = np.zeros(len(codes), dtype=np.float32)
    for last in range(2, min(SPAN, len(codes))):
        size = len(codes) - last
        outer = codes[:size] * (ALPHABET * ALPHABET) + codes[last:]
        total = table[outer + codes[1 : 1 + size] * ALPHABET]
        for first in range(2, last):
            total += table[outer + codes[first : first + size] * ALPHABET]
        total *= word[:size] == word[last:]
        at[:size] += total * np.float32(DECAY ** (last + 1))
    return np.bincount(word, weights=at) / _norms(_word_sizes(word))


class Landmarks:
    """Words that span the kernel: one row of weights for each subsequence that occurs in them; row 0 is for all others."""

    def __init__(self, words: list[str], letters: Letters):
        codes, word, _ = letters.read("\n".join(words))
        at, found, weights = subsequences(codes, word)
        self.found, row = np.unique(found, return_inverse=True)
        self.row = np.zeros(ALPHABET**3, dtype=np.int32)
        self.row[self.found] = 1 + np.arange(len(self.found))
        self.weights = np.zeros((len(self.found) + 1, len(words)))
        np.add.at(self.weights, (row + 1, at), weights)
        self.weights /= _norms(_word_sizes(word, len(words)))


def _kernel(words: list[str], letters: Letters, landmarks: Landmarks) -> np.ndarray:
    """Similarity of words to landmarks."""
    out = np.zeros((len(words), landmarks.weights.shape[1]))
    for start in range(0, len(words), 500):
        some = words[start : start + 500]
        codes, word, _ = letters.read("\n".join(w.replace("\n", "") for w in some))
        at, found, weights = subsequences(codes, word)
        order = np.argsort(at, kind="stable")
        present, first = np.unique(at[order], return_index=True)
        if len(present):
            products = landmarks.weights[landmarks.row[found[order]]] * weights[order, None]
            out[start + present] = np.add.reduceat(products, first, axis=0)
        out[start : start + len(some)] /= _norms(_word_sizes(word, len(some)))[:, None]
    return out


def _separate(features: np.ndarray, toxic: np.ndarray, times: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last one is the offset.

    Rows count as often as ``times`` says, and both classes weigh alike.
    """
    x = np.column_stack([features, np.ones(len(features))])
    y = np.where(toxic, 1.0, -1.0)
    each = cost * times.sum() / 2 * times / np.where(toxic, max(times[toxic].sum(), 1), max(times[~toxic].sum(), 1))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        inside = y * (x @ weights) < 1
        part = x[inside] * each[inside, None]
        new = np.linalg.solve(np.eye(x.shape[1]) + part.T @ x[inside], part.T @ y[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _logistic(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability curve, slightly smoothed."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x = np.column_stack([scores, np.ones(len(scores))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve = curve + np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * curve)
    return float(curve[0]), float(curve[1])


def telling_words(texts: list[str], toxic: np.ndarray, least: int = 5, odds: float = 10.0) -> set[str]:
    """Words that follow many different words in toxic texts and are rare in clean ones. Copies of a text add nothing."""
    often = Counter(word for text, t in zip(texts, toxic, strict=True) if t for word in set(text.lower().split()))
    likely = {word for word, n in often.items() if n >= least}
    followed: tuple[set, set] = (set(), set())
    sizes = [1, 1]
    for text, is_toxic in zip(texts, toxic, strict=True):
        words = text.lower().split()
        sizes[int(is_toxic)] += len(words)
        followed[int(is_toxic)].update(p for p in zip(["", *words], words, strict=False) if p[1] in likely)
    clean, bad = (Counter(word for _, word in pairs) for pairs in followed)
    return {w for w, n in bad.items() if n >= least and n / (clean[w] + 0.5) * sizes[0] / sizes[1] >= odds}


class ToxicityModel:
    """A weight for every subsequence, and the curve from a text's worst word to a probability."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        self.table = None
        self.letters = Letters(texts)
        lettered = np.array([len(self.letters.read(t)[0]) > 0 for t in texts], dtype=bool)
        texts, toxic = [t for t, kept in zip(texts, lettered, strict=True) if kept], toxic[lettered]
        if toxic.all() or not toxic.any():
            return
        self.offset, self.table = 0.0, self._first_guess(texts, toxic)
        telling = telling_words(texts, toxic)
        random = np.random.default_rng(7)
        clean: list[str] = []
        for _ in range(ROUNDS):
            scores = [word_scores(*self.letters.read(t)[:2], self.table) for t in texts]
            usual = np.quantile([s.max() for s, t in zip(scores, toxic, strict=True) if not t], 0.99)
            bad = []
            for text, score, is_toxic in zip(texts, scores, toxic, strict=True):
                if is_toxic:
                    chosen = {int(np.argmax(score)), *np.flatnonzero(score > usual).tolist()}
                else:
                    chosen = {int(np.argmax(score)), *random.integers(len(score), size=3).tolist()}
                (bad if is_toxic else clean).extend(self._words(text, sorted(chosen)))
                if is_toxic:
                    bad.extend(sorted(telling.intersection(text.lower().split())))
            self._learn(bad, clean)
        self.curve = _logistic(np.array([self._worst(t) for t in texts]), toxic)

    def _words(self, text: str, numbers: list[int]) -> list[str]:
        word = self.letters.read(text)[2]
        starts, ends = np.searchsorted(word, numbers), np.searchsorted(word, numbers, side="right")
        low = text.lower()
        return [low[start:end].strip() for start, end in zip(starts, ends, strict=True)]

    def _first_guess(self, texts: list[str], toxic: np.ndarray) -> np.ndarray:
        """Log odds of each subsequence between toxic and clean texts."""
        having = np.zeros((2, ALPHABET**3))
        for text, is_toxic in zip(texts, toxic, strict=True):
            seen = np.zeros(ALPHABET**3, dtype=bool)
            seen[subsequences(*self.letters.read(text)[:2])[1]] = True
            having[int(is_toxic)] += seen
        share = (having + 1) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 2)
        odds = np.log(share[1] / share[0])
        return np.where(having.sum(axis=0) > 0, odds, 0).astype(np.float32)

    def _learn(self, bad: list[str], clean: list[str]) -> None:
        often = [w for w, _ in Counter(bad).most_common(LANDMARKS)] + [w for w, _ in Counter(clean).most_common(LANDMARKS)]
        landmarks = Landmarks(often, self.letters)
        values, vectors = np.linalg.eigh(_kernel(often, self.letters, landmarks))
        kept = values > 1e-6 * values.max()
        whitened = vectors[:, kept] / np.sqrt(values[kept])
        words = [*Counter(bad).items(), *Counter(clean).items()]
        features = _kernel([w for w, _ in words], self.letters, landmarks) @ whitened
        times = np.array([n for _, n in words], dtype=float)
        weights = _separate(features, np.arange(len(words)) < len(set(bad)), times)
        self.table = np.zeros(ALPHABET**3, dtype=np.float32)
        self.table[landmarks.found] = landmarks.weights[1:] @ (whitened @ weights[:-1])
        self.offset = float(weights[-1])

    def _worst(self, text: str) -> float:
        read = (self.letters.read(piece) for piece in _pieces(text))
        scores = (word_scores(codes, word, self.table).max() for codes, word, _ in read if len(codes))
        return max(map(float, scores), default=-1.0) + self.offset

    def score(self, text: str) -> float:
        if self.table is None:
            return 0.0
        slope, offset = self.curve
        return float(1 / (1 + np.exp(-np.clip(slope * self._worst(text) + offset, -30, 30))))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_texts: int = MOST_TEXTS,
) -> ToxicityModel:
    """Train on about ``most_texts`` texts of each class, leaving out those longer than ``LONGEST_TEXT`` characters.

    Labels other than 0 and 1 are left out. A document with several labels counts as toxic if one of them says so.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
    sample = sample_per_class(known.agg(F.max(label_col).alias("toxic")), "toxic", "id", most_texts)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample's size is bounded by its construction.
    chosen = texts.where(F.length("text") <= LONGEST_TEXT).join(F.broadcast(sample), "id")
    table = chosen.toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return ToxicityModel(table["text"].to_pylist(), np.array(table["toxic"].to_pylist(), dtype=bool))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shared.value.score(t or "") for t in batch.to_pylist()], type=pa.float64())

    return F.arrow_udf(scores, "double")(text)
