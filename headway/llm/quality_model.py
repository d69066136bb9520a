"""A text quality classifier: logistic regression on hashed word n-grams.

The features of a text are its words and marks and all pairs of neighbours,
hashed into a fixed number of places; a word that only repeats the one before
is counted as a repetition, whatever the word.  Weights are learned online by
follow-the-regularised-leader updates, which leave most of them at exactly
zero, and a text's score is a sparse dot product.  A null or empty text has
no features and gets the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import labelled_sample
from headway.llm.words import Slices, mix

LEARN_ROWS = 8000
PLACES = 1 << 18
PASSES = 3
LEAST_UPDATES = 10_000
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.3, 0.1

_SPACE, _MARK, _WORD = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[:128] = _MARK
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = _WORD
_BIAS, _REPEAT, _FIRST = 0, 1, 2


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the text's features, of length 1 besides the bias."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    kind = _KIND[data]
    borders = np.concatenate(([0], np.flatnonzero(np.diff(kind)) + 1, [len(kind)])) if len(data) else np.zeros(1, np.int64)
    starts, ends = borders[:-1], borders[1:]
    tokens = kind[starts] != _SPACE
    words = Slices(data).hash(starts[tokens], ends[tokens])
    if not len(words):
        return np.array([_BIAS]), np.ones(1)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(PLACES - _FIRST) + np.uint64(_FIRST)
    pairs[words[:-1] == words[1:]] = _REPEAT
    places, counts = np.unique(np.concatenate((words % np.uint64(PLACES - _FIRST) + np.uint64(_FIRST), pairs)).astype(np.int64), return_counts=True)
    values = counts / np.sqrt(np.sum(np.square(counts, dtype=np.float64)))
    return np.concatenate(([_BIAS], places)), np.concatenate(([1.0], values))


class Leader:
    """Per-coordinate follow-the-regularised-leader for logistic loss."""

    def __init__(self):
        self.z, self.n = np.zeros(PLACES), np.zeros(PLACES)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (_logistic(weights @ values) - label) * values
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / ALPHA * weights
        self.n[at] = grown


def _logistic(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [
        (id_, features(text.as_py()), label)
        for batch in batches for id_, text, label in zip(batch["doc_id"].to_pylist(), batch["text"], batch["label"].to_pylist(), strict=True)
    ]
    rows.sort(key=lambda row: row[0])
    leader = Leader()
    for turn in range(max(PASSES, -(-LEAST_UPDATES // max(len(rows), LEAST_UPDATES // 20)))):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            leader.learn(*rows[i][1], rows[i][2])
    yield pa.record_batch([pa.array([leader.weights().astype(np.float32).tobytes()])], names=["weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> bytes:
    """Weights learned from at most ``rows`` labelled texts, half of either label, none held out.

    Without any labelled text all weights are 0, and every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", rows)
    learned = sample.repartition(1).mapInArrow(_fit, "weights binary").first()
    return bytes(learned["weights"]) if learned else np.zeros(PLACES, np.float32).tobytes()


def quality_of(text: Column, weights: bytes) -> Column:
    """The quality score of a text column, from 0 to 1."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.frombuffer(weights, np.float32).astype(np.float64)
        for part in parts:
            found = (features(text.as_py()) for text in part)
            yield pa.array([float(_logistic(known[at] @ values)) for at, values in found], pa.float64())

    return score(text.cast("string"))
