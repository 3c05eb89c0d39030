"""A quality model: a factorisation machine over words, text statistics and length.

The score of a text adds a weight for each feature and, for each pair of features, the
product of both values and of the dot product of two short vectors.  The sum over all pairs
costs no more than one over the features, as half the square of a sum less the sum of
squares.  Features are hashed words, the statistics that the quality rules use, and the
character count that the table records.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.text_statistics import base_counts
from llm.words import EXACT, LOWER, slices, split_words

WORDS = 512  # columns that words are hashed to
RANK = 8  # length of the vectors of pairs
SAMPLE = 6000  # labelled documents that the model is fitted to, at most
THRESHOLD = 0.3


def features(texts: pa.Array, n_chars: np.ndarray) -> np.ndarray:
    """One row for each text: statistics first, then hashed words."""
    words = split_words(texts)
    exact, n = words.hashes(EXACT), len(texts)
    counts = base_counts(words, exact)
    size = np.maximum(counts["n_words"], 1)
    span = np.maximum(np.diff(words.offsets), 1)

    def share(low: int, high: int) -> np.ndarray:
        inside = (words.data >= low) & (words.data <= high)
        total = np.append(0, np.cumsum(inside))
        return (total[words.offsets[1:]] - total[words.offsets[:-1]]) / span

    statistics = [
        np.log1p(counts["n_words"]), counts["word_chars"] / size / 10, counts["n_symbols"] / size,
        np.log1p(counts["n_dup_lines"]), counts["n_repeat_words"] / size,
        share(65, 90), share(97, 122), share(48, 57), share(33, 47), share(10, 10), share(124, 124),
        np.log1p(np.maximum(n_chars, 0)),
    ]
    place = words.text_of_word() * WORDS + (words.hashes(LOWER) % np.uint64(WORDS)).astype(np.int64)
    bags = np.sqrt(np.bincount(place, minlength=n * WORDS).reshape(n, WORDS))
    bags /= np.maximum(np.linalg.norm(bags, axis=1, keepdims=True), 1)
    return np.column_stack([*statistics, bags]).astype(np.float32)


@dataclass
class FactorisationMachine:
    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        x = np.clip((x - self.mean) / self.scale, -5, 5)
        pairs = ((x @ self.vectors) ** 2 - (x**2) @ (self.vectors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, *, rank: int = RANK, epochs: int = 15, rate: float = 0.03, decay: float = 1e-3) -> FactorisationMachine:
    """Fits by gradient steps (AdaGrad) over small batches; the same data give the same model."""
    random = np.random.default_rng(0)
    model = FactorisationMachine(x.mean(0), x.std(0) + 1e-3, 0.0, np.zeros(x.shape[1]), random.normal(0, 0.01, (x.shape[1], rank)))
    model.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    scaled = np.clip((x - model.mean) / model.scale, -5, 5)
    seen = [1e-6 + np.zeros_like(model.weights), 1e-6 + np.zeros_like(model.vectors)]
    for _ in range(epochs):
        for at in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            rows = scaled[at]
            error = (model.score(x[at]) - y[at]) / len(at)
            inner = rows @ model.vectors
            slope = rows.T @ (error[:, None] * inner) - model.vectors * ((rows**2).T @ error)[:, None]
            for value, grad, past in zip((model.weights, model.vectors), (rows.T @ error, slope), seen):
                grad = grad + decay * value
                past += grad**2
                value -= rate * grad / np.sqrt(past)
            model.bias -= rate * float(error.sum())
    return model


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part in slices(batch):
            yield part, features(part.column("text"), part.column("n_chars").fill_null(0).to_numpy())


def train(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> FactorisationMachine | None:
    """A model from ``docs`` (``doc_id``, ``text``, ``n_chars``) and ``labels`` (``doc_id``, ``label``).

    At most ``sample`` labelled documents are used, chosen by a hash of their id.  Without
    any there is no model.
    """

    def read(batches):
        for part, x in _rows(batches):
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array([r.tobytes() for r in x], pa.binary())], ["label", "x"])

    chosen = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("n_chars").cast("bigint"), F.col("label").cast("double"))
    found = rows.mapInArrow(read, "label double, x binary").toArrow().sort_by([("label", "ascending"), ("x", "ascending")])
    if not found.num_rows:
        return None
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), np.float32).reshape(found.num_rows, -1)
    return fit(x, found.column("label").to_numpy())


def score(docs: DataFrame, model: FactorisationMachine | None, *, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row; a null text counts as empty.

    Without a model every score is 0.5.
    """

    def apply(batches):
        for part, x in _rows(batches):
            scores = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text", F.col("n_chars").cast("bigint")).mapInArrow(apply, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
