"""Toxicity by a chain of linear models, one for each category.

Each model sees which words and beginnings of words a text has, and what the models of the
categories before it say.  In training these earlier answers come from models that didn't
see the document (out-of-fold predictions), so that later models learn how far to trust
them.

The labels say only whether a text is toxic.  The categories before that one are kinds of toxic
texts, found by clustering the labelled ones by their terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import LOWER, hash_spans, slices, split_words

BUCKETS = 1 << 20  # that words and their beginnings are hashed to
BEGINNINGS = (5, 6, 7, 8)  # bytes
TERMS = 400  # that the models use
SAMPLE = 6000  # labelled documents that the models are fitted to, at most
FOLDS = 3
LIMIT = 0.5  # a text that is likelier toxic than this is rejected

KINDS = 2  # of toxic texts, told apart by the terms that they share
CATEGORIES = [*(f"kind_{i + 1}" for i in range(KINDS)), "toxic"]


def terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, as pairs of text and bucket.

    ``wanted`` may say for each bucket whether it is of use.
    """
    words = split_words(texts)
    owner, found = words.text_of_word(), []
    for length in (None, *BEGINNINGS):
        longer = slice(None) if length is None else words.end - words.start > length
        start = words.start[longer]
        end = words.end[longer] if length is None else start + length
        bucket = (hash_spans(words.data, start, end, LOWER) % np.uint64(BUCKETS)).astype(np.int64)
        keep = slice(None) if wanted is None else wanted[bucket]
        found.append(owner[longer][keep] * BUCKETS + bucket[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Chain:
    """``column`` has the place of each bucket among the terms, or -1."""

    column: np.ndarray
    weights: list[np.ndarray]

    def table(self, text: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        x, at = np.zeros((n, self.column.max() + 1)), self.column[bucket]
        x[text[at >= 0], at[at >= 0]] = 1
        return x

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each category, in order, for each row."""
        for weights in self.weights:
            x = np.column_stack([x, _sigmoid(x @ weights[:-1] + weights[-1])])
        return x[:, x.shape[1] - len(self.weights) :]


def kinds_of(x: np.ndarray, kinds: int = KINDS, steps: int = 20) -> np.ndarray:
    """A 0/1 column for each of several clusters of the rows of ``x``, by the cosine between them.

    The first centre is the row nearest to the mean, each further one the row least like those before.
    """
    length = np.linalg.norm(x, axis=1, keepdims=True)
    x = x / np.maximum(length, 1e-9)
    centres = x[[np.argmax(x @ x.mean(axis=0))]]
    while len(centres) < kinds:
        # A row without terms is like no other, but no centre.
        like = np.where(length[:, 0] > 0, (x @ centres.T).max(axis=1), 2)
        centres = np.vstack([centres, x[np.argmin(like)]])
    for _ in range(steps):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[nearest == k].sum(axis=0) for k in range(kinds)])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
    return np.eye(kinds, dtype=int)[nearest]


def fit_chain(text: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> Chain:
    """Fits the chain to the terms of some texts and whether each is ``toxic``, which some are."""
    n, last = len(toxic), toxic.astype(bool)
    with_label = np.bincount(bucket, weights=last[text], minlength=BUCKETS)
    count = np.bincount(bucket, minlength=BUCKETS)
    # How much more often a term is in toxic texts than by chance, in standard deviations.
    rate = last.mean()
    surprise = np.abs(with_label - rate * count) / np.sqrt(count * rate * (1 - rate) + 1)
    best = np.argsort(-np.where(count >= 3, surprise, 0), kind="stable")[:TERMS]
    column = np.full(BUCKETS, -1, np.int16)
    column[best] = np.arange(len(best))
    chain = Chain(column, [])
    x, fold = chain.table(text, bucket, n), np.arange(n) % FOLDS
    labels = np.zeros((n, len(CATEGORIES)))
    labels[last, :-1] = kinds_of(x[last])
    labels[:, -1] = last
    for y in labels.T:
        chain.weights.append(fit_linear(x, y))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            w = fit_linear(x[fold != k], y[fold != k])
            unseen[fold == k] = _sigmoid(x[fold == k] @ w[:-1] + w[-1])
        x = np.column_stack([x, unseen])
    return chain


def train(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> Chain | None:
    """A chain from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``sample`` labelled documents are used, chosen by a hash of their id.  Without
    both toxic and other documents there is no chain.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, bucket = terms(part.column("text"))
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(bucket.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), lists], ["doc_id", "toxic", "terms"])

    chosen = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int")))
    rows = docs.join(chosen, "doc_id").where("text is not null").select("doc_id", "text", "toxic")
    found = rows.mapInArrow(read, "doc_id bigint, toxic int, terms array<int>").toArrow().sort_by("doc_id").combine_chunks()
    toxic = found.column("toxic").to_numpy()
    if not len(toxic) or not 0 < toxic.sum() < len(toxic):
        return None
    lists = found.column("terms").combine_chunks()
    text = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    return fit_chain(text, lists.flatten().to_numpy().astype(np.int64), toxic)


def score(docs: DataFrame, chain: Chain | None, *, limit: float = LIMIT, added: tuple[str, str] = ("toxicity", "rejected")) -> DataFrame:
    """``docs`` with a struct of the probability of each category, and whether it is rejected.

    ``added`` names both columns; any of ``docs`` with these names is replaced.  Null and empty texts have no terms and are never rejected.
    Without a chain every probability is 0.
    """
    names = [c for c in docs.columns if c not in added]
    docs = docs.select(names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                p = np.zeros((part.num_rows, len(CATEGORIES)))
                if chain:
                    p = chain.predict(chain.table(*terms(part.column("text"), chain.column >= 0), part.num_rows))
                p[np.diff(split_words(part.column("text")).first) == 0] = 0
                given = pa.StructArray.from_arrays([pa.array(c) for c in p.T], CATEGORIES)
                columns = [part.column(i) for i in range(len(names))] + [given, pa.array(p[:, -1] > limit)]
                yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    kind = "struct<" + ",".join(f"{c}:double" for c in CATEGORIES) + ">"
    schema = docs.withColumns({added[0]: F.lit(None).cast(kind), added[1]: F.lit(None).cast("boolean")}).schema
    return docs.mapInArrow(apply, schema)


def keep_civil(docs: DataFrame, chain: Chain | None, *, limit: float = LIMIT) -> DataFrame:
    """The rows of ``docs`` that aren't rejected."""
    return score(docs, chain, limit=limit, added=("_toxicity", "_rejected")).where("not _rejected").select(docs.columns)
