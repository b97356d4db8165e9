"""A quality classifier that learns from labelled texts: logistic regression on hashed word n-grams.

Every word counts in two writings: as it stands, and by its shape, in which letters only keep their
case and digits are alike.  Shapes carry over to words never seen in training.  Runs of words in
either writing are hashed to the places of one weight vector.  Training follows the regularised
leader: each text updates only the weights of its own n-grams, and weights that never earn their
keep stay exactly 0.  The score of a text is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places for n-grams; one more weight is the constant.
PLACES = 1 << 18
#: Labelled texts that training reads at most: those with the smallest hashed ids.
TRAINING_ROWS = 20_000
WORDS_IN_RUN, SHAPES_IN_RUN = 2, 3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SAME = np.uint64(0x5851F42D4C957F2D)
_SHAPE = bytes(
    ord("0") if 48 <= b < 58 else ord("A") if 65 <= b < 91 else ord("a") if 97 <= b < 123 or b >= 128 else b for b in range(256)
)


def _hashed(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def _runs(hashes: np.ndarray, longest: int, writing: int) -> Iterator[np.ndarray]:
    run = np.full(len(hashes), writing, np.uint64)
    for length in range(min(longest, len(hashes))):
        run = (run[: len(hashes) - length] ^ hashes[length:]) * _MIX
        run ^= run >> np.uint64(29)
        yield run


def ngram_places(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's n-grams, each once, and their values: counts scaled to length 1, and the constant.

    The shape of a word that repeats the one before it is a shape of its own.  A text without words
    has the constant only.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return np.array([PLACES]), np.ones(1)
    hashes, shapes = _hashed(words), _hashed(raw.translate(_SHAPE).split())
    shapes[1:][hashes[1:] == hashes[:-1]] ^= _SAME
    runs = [*_runs(hashes, WORDS_IN_RUN, 1), *_runs(shapes, SHAPES_IN_RUN, 2)]
    places, counts = np.unique(np.concatenate(runs) % np.uint64(PLACES), return_counts=True)
    return np.append(places.astype(np.int64), PLACES), np.append(counts / np.sqrt(np.square(counts, dtype=float).sum()), 1.0)


@dataclass
class FollowTheLeader:
    """Online logistic regression: per-place step sizes, with weights shrunk to exactly 0 by ``lasso``."""

    rate: float = 2.0
    smooth: float = 1.0
    lasso: float = 0.05
    ridge: float = 0.1

    def __post_init__(self):
        self._pull, self._squares = np.zeros(PLACES + 1), np.zeros(PLACES + 1)

    def weights(self, places=slice(None)) -> np.ndarray:
        """The weights that the gradients so far call for."""
        pull = self._pull[places]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.lasso, 0)
        return -shrunk / ((self.smooth + np.sqrt(self._squares[places])) / self.rate + self.ridge)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        """Take one text into account."""
        weights, squares = self.weights(places), self._squares[places]
        gradient = (_logistic(weights @ values) - label) * values
        grown = squares + gradient**2
        self._pull[places] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self._squares[places] = grown


def _logistic(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityClassifier:
    """A trained weight vector of :data:`PLACES` + 1 numbers."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that the label is 1; a null text counts as empty."""
        weights = self.weights

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            found = map(ngram_places, texts)
            return pd.Series([_logistic(weights[places] @ values) for places, values in found], dtype=float)

        return score(text)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS
) -> QualityClassifier:
    """Train on the documents that ``labels`` marks 0 or 1, at most ``rows`` of them.

    N-grams are hashed where the texts lie; one task then learns from the bounded sample, always in
    the same order.  Null ids and labels are left out, and of an id's repeated rows one counts.  Without
    any label every score is 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("label"))
    known = docs.select(key).join(marked, key).distinct().select(key, "label", F.xxhash64(key).alias("turn")).orderBy("turn", key).limit(rows)

    @F.pandas_udf("places array<long>, values array<double>")
    def places(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_places(t) for t in texts], columns=["places", "values"])

    hashed = docs.select(key, text).join(F.broadcast(known), key).select("turn", key, "label", places(text).alias("n")).select("*", "n.*")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, last = FollowTheLeader(), None
        for batch in batches:
            for turn, where, values, mark in zip(batch[key], batch["places"], batch["values"], batch["label"]):
                if turn != last:
                    model.learn(where, values, mark)
                last = turn
        yield pd.DataFrame({"weights": [model.weights().astype(np.float32).tobytes()]})

    ordered = hashed.select("turn", key, "label", "places", "values").repartition(1).sortWithinPartitions("turn", key, "places")
    learnt = ordered.mapInPandas(learn, "weights binary").collect()
    return QualityClassifier(np.frombuffer(learnt[0]["weights"], np.float32) if learnt else np.zeros(PLACES + 1, np.float32))
