"""Runs: stretches of a text in which the same words come again and again.

A run has a smallest period of ``q`` words, is at least two periods long and can't be extended
with that period.  All runs of all texts in a slice are found together:

1. *Suffix array.*  Prefix doubling ranks the suffixes of each text.  Its steps also name every
   stretch of 1, 2, 4, ... words, so equal stretches are compared in a few look-ups.
2. *Internal pattern matching.*  A run with a long enough period holds an aligned block of words
   that occurs again one period later.  A wavelet tree over the suffix array gives the next
   occurrence in the neighbouring window.  Occurrences less than a block apart form an arithmetic
   progression, so three queries describe them all.
3. *Candidates.*  Each distance to an occurrence may be a period.  Extending both stretches as far
   as they agree gives the run, and the smallest period found for a stretch is its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from llm.words import EXACT, mix, slices, split_words

MIN_WORDS = 12  # of a run; with less than 5, runs of one or two words' period could be missed

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of some sorted keys, where its group of equal keys begins and how large it is."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(keys)))
    return np.repeat(first, sizes), np.repeat(sizes, sizes)


class SuffixRanks:
    """Ranks of all suffixes, text by text, after their first 1, 2, 4, ... words.

    ``ranks[k][i]`` is where the suffixes that begin with the same ``2**k`` words as suffix ``i``
    begin in the suffix array; different texts share no ranks.  ``groups[k]`` has the suffixes
    that share these words with another one, and how many do.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, ends: np.ndarray):
        n = len(words)
        keys = mix(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        rank = np.full(n + 1, -1, np.int32)
        rank[order], sizes = _groups(keys[order])
        self.ranks, self.groups = [rank], []
        width = 1
        while True:
            active = order[sizes > 1]
            self.groups.append((active, sizes[sizes > 1]))
            if not len(active):
                return
            old = rank[active].astype(np.int64)
            after = active + width
            following = np.where(after < ends[active], rank[np.minimum(after, n)], -1)
            keys = old * (n + 2) + following + 1
            by_key = np.argsort(keys)
            order, old = active[by_key], old[by_key]
            start, sizes = _groups(keys[by_key])
            rank = rank.copy()
            rank[order] = old + start - _groups(old)[0]
            self.ranks.append(rank)
            width *= 2

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from ``i`` and from ``j`` on."""
        same = np.zeros(len(i), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            same += (self.ranks[k][i + same] == self.ranks[k][j + same]).astype(np.int64) << k
        return same

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree before ``i`` and before ``j``; ``i`` is smaller."""
        same = np.zeros(len(i), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            a, b = i - same - (1 << k), j - same - (1 << k)
            same += ((a >= 0) & (self.ranks[k][np.maximum(a, 0)] == self.ranks[k][np.maximum(b, 0)])).astype(np.int64) << k
        return same


class WaveletTree:
    """Order queries on any stretch of a sequence of different numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.bits = len(values).bit_length()
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.zeros.append(zeros)
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the numbers from place ``low`` up to ``high`` are less than ``limit``."""
        found = np.zeros(len(low), np.int64)
        for depth, zeros in enumerate(self.zeros):
            one = (limit >> (self.bits - 1 - depth) & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number at place ``k`` in order of size, from 0, between ``low`` and ``high``."""
        found = np.zeros(len(low), np.int64)
        for depth, zeros in enumerate(self.zeros):
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = k - np.where(one, b - a, 0)
            found += one.astype(np.int64) << (self.bits - 1 - depth)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def _candidates(suffixes: SuffixRanks) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which an aligned block of words occurs again."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(suffixes.groups) < 2 or not len(suffixes.groups[1][0]):
        return none
    # The part of the suffix array whose suffixes share two words with another one.
    kept = np.sort(suffixes.groups[1][0])
    by_rank = np.argsort(suffixes.ranks[-1][kept])
    tree, slots = WaveletTree(by_rank), suffixes.ranks[-1][kept][by_rank]

    blocks = []
    for k, (active, sizes) in enumerate(suffixes.groups[1:], 1):
        aligned = active & ((1 << k) - 1) == 0
        at = active[aligned]
        low = np.searchsorted(slots, suffixes.ranks[k][at])
        blocks.append((at, np.full(len(at), 1 << k), low, low + sizes[aligned]))
    at, width, low, high = (np.concatenate(x).astype(np.int64) for x in zip(*blocks))
    # Blocks of w words find periods from 2w - 1 to 4w - 2; those of two also shorter ones.
    start, stop = at + np.where(width == 2, 1, 2 * width - 1), at + 4 * width - 2
    places, distances = [], []
    while len(at):
        skipped = tree.below(low, high, np.searchsorted(kept, start))
        some = skipped < high - low
        at, width, low, high, stop, skipped = (x[some] for x in (at, width, low, high, stop, skipped))
        first = kept[tree.smallest(low, high, skipped)]
        some = first <= stop
        at, width, low, high, stop, skipped, first = (x[some] for x in (at, width, low, high, stop, skipped, first))
        start = np.minimum(first + width - 1, stop) + 1
        count = tree.below(low, high, np.searchsorted(kept, start)) - skipped
        step = np.zeros(len(at), np.int64)
        more = count > 1
        step[more] = kept[tree.smallest(low[more], high[more], skipped[more] + 1)] - first[more]
        turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        places.append(np.repeat(at, count))
        distances.append(np.repeat(first - at, count) + turn * np.repeat(step, count))
    return np.concatenate(places), np.concatenate(distances)


def runs_of(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and then period.

    ``words`` are hashes of the words of some texts and those of text ``i`` lie from ``first[i]``
    up to ``first[i + 1]``.
    """
    lengths = np.diff(first)
    suffixes = SuffixRanks(words, np.repeat(np.arange(len(lengths)), lengths), np.repeat(first[1:], lengths))
    place, period = _candidates(suffixes)
    start = place - suffixes.behind(place, place + period)
    end = place + period + suffixes.ahead(place, place + period)
    good = end - start >= np.maximum(min_words, 2 * period)
    start, end, period = start[good], end[good], period[good]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _find(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                start, length, period = runs_of(words.hashes(EXACT), words.first, min_words)
                n = len(words.start)
                change = np.zeros(n + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.subtract.at(change, start + length, 1)
                kept = np.cumsum(change[:n]) == 0
                before = np.zeros(n + 1, np.int64)
                np.cumsum(kept, out=before[1:])
                strings = words.strings().filter(pa.array(kept))
                texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(before[words.first]), strings), pa.scalar(b" ", pa.large_binary()))
                bounds = np.searchsorted(start, words.first)
                own = np.repeat(words.first[:-1], np.diff(bounds))
                items = pa.StructArray.from_arrays([pa.array(start - own), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), items), texts.cast(pa.large_string()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return find


def collapse_runs(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` has the start (a word's number from 0), length and period of each run, by start and
    then period.  ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces.  A null or empty text has no runs and collapses to ''.
    """
    return docs.select("doc_id", "text").mapInArrow(_find(min_words), f"doc_id {dict(docs.dtypes)['doc_id']}, runs {_RUNS}, collapsed string")
