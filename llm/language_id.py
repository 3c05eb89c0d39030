"""Language identification with a bit-sliced Bloom filter of n-grams.

Each row of the filter has one bit for each language, in as many masks of 64 bits as the
languages need.  The n-gram's hashes choose
a few rows, and what these have in common are the languages that contain it.  A text gets, for
each language, the number of its n-grams found there, less those expected by chance from how
full that language's slice is.  The language with most wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.words import IS_SPACE, mix, slices, text_bytes

GRAM = 5  # bytes, in lower case
ROWS = 1 << 20  # of the filter
PROBES = 3
SAMPLE = 2000  # documents of a language that the filter is filled from, about
LEAST = 3  # times that an n-gram must be found in them
SHARE = 0.2  # of the language where it is most frequent
LETTERS = r"\p{L}"

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_FOLD[IS_SPACE] = 32


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams as numbers, and for each text where its own begin (with the end as last).

    A space before and after each text marks where its words end, and gives short texts n-grams.
    """
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(space, texts.cast(pa.large_string()).fill_null(""), space, nothing)
    data, offsets = text_bytes(spaced)
    n = max(0, len(data) - GRAM + 1)
    codes, folded = np.zeros(n, np.uint64), _FOLD[data]
    for k in range(GRAM):
        codes = codes << np.uint64(8) | folded[k : n + k]
    inside = _within(offsets, n)
    return codes[inside], np.append(0, np.cumsum(inside))[np.minimum(offsets, n)]


def _within(offsets: np.ndarray, n: int) -> np.ndarray:
    """Whether the n-gram at each byte ends in the text where it begins."""
    inside = np.ones(n, bool)
    for k in range(1, GRAM):
        at = offsets[1:-1] - k
        inside[at[(at >= 0) & (at < n)]] = False
    return inside


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray  # for each 64 languages, one of every row
    usual: int = 0  # number of the most frequent language

    def __post_init__(self) -> None:
        filled = [np.mean(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        #: Chance that a language seems to contain an n-gram that it doesn't.
        self.chance = np.array(filled) ** PROBES

    def count(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language: n-grams found, corrected for chance."""
        rows = list(_rows_of(codes))
        found = np.zeros((len(bounds) - 1, len(self.languages)))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                common = np.full(len(codes), ~np.uint64(0))
                for at in rows:
                    common &= self.masks[i // 64][at]
            total = np.append(0, np.cumsum(common >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64))
            found[:, i] = total[bounds[1:]] - total[bounds[:-1]]
        n = np.diff(bounds)[:, None]
        return np.maximum(0, (found - n * self.chance) / (1 - self.chance))


def _rows_of(codes: np.ndarray) -> Iterator[np.ndarray]:
    hashed = mix(codes)
    for k in range(PROBES):
        yield (hashed >> np.uint64(20 * k) & np.uint64(ROWS - 1)).astype(np.int64)


def train(docs: DataFrame, *, sample: int = SAMPLE) -> LanguageFilter:
    """A filter from the n-grams of ``docs`` (``doc_id``, ``text``, ``lang``).

    About ``sample`` documents of each language are used, chosen by a hash of their id.  An
    n-gram belongs to the languages in whose documents it is about as frequent as anywhere,
    which keeps out quotations.  Only the filter's masks reach the driver.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes, bounds = grams(part.column("text"))
                languages = part.column("lang").dictionary_encode()
                owner = np.repeat(languages.indices.to_numpy(), np.diff(bounds)).astype(np.uint64)
                pairs, counts = np.unique(owner << np.uint64(8 * GRAM) | codes, return_counts=True)
                lang = languages.dictionary.take(pa.array((pairs >> np.uint64(8 * GRAM)).astype(np.int64)))
                gram = pairs & np.uint64((1 << 8 * GRAM) - 1)
                yield pa.RecordBatch.from_arrays([lang, pa.array(gram.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter(["und"], np.zeros((1, ROWS), np.uint64))
    languages = sorted(sizes)
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(ROWS * min(1, sample / n)))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROWS)) < part[F.col("lang")])
    counted = chosen.select("text", "lang").mapInArrow(read, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    documents = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, float(min(n, sample)))])
    frequent = counted.where(F.col("n") >= LEAST).withColumn("rate", F.col("n") / documents[F.col("lang")])
    highest = F.max("rate").over(Window.partitionBy("gram"))
    typical = frequent.withColumn("highest", highest).where(F.col("rate") >= SHARE * F.col("highest"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bit of each n-gram's language in the rows that the n-gram chooses."""
        for batch in batches:
            number = pc.index_in(batch.column("lang"), pa.array(languages)).to_numpy().astype(np.uint64)
            group, bit = pa.array((number >> np.uint64(6)).astype(np.int32)), np.uint64(1) << (number & np.uint64(63))
            for at in _rows_of(batch.column("gram").to_numpy().astype(np.uint64)):
                yield pa.RecordBatch.from_arrays([group, pa.array(at), pa.array(bit.view(np.int64))], ["group", "at", "mask"])

    marked = typical.select("lang", "gram").mapInArrow(mark, "group int, at bigint, mask bigint")
    rows = marked.groupBy("group", "at").agg(F.bit_or("mask").alias("mask")).toArrow()
    masks = np.zeros((-(-len(languages) // 64), ROWS), np.uint64)
    masks[rows.column("group").to_numpy(), rows.column("at").to_numpy()] = rows.column("mask").to_numpy().view(np.uint64)
    return LanguageFilter(languages, masks, languages.index(max(languages, key=sizes.get)))


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    The score is the winner's part of all n-grams found.  Null texts and texts without a
    letter are ``und`` with the score 0.  Ties go to the first language by name, and texts of
    which no n-gram is found to the most frequent language, with the score 0.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(languages.languages, object)
        for batch in batches:
            for part in slices(batch):
                found = languages.count(*grams(part.column("text")))
                best = np.where(found.any(axis=1), found.argmax(axis=1), languages.usual)
                score = found.max(axis=1) / np.maximum(found.sum(axis=1), 1e-9)
                letters = pc.match_substring_regex(part.column("text"), LETTERS).fill_null(False).to_numpy(zero_copy_only=False)
                lang = np.where(letters, names[best], "und")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lang, pa.string()), pa.array(np.where(letters, score, 0.0))], ["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id bigint, lang_pred string, score double")
