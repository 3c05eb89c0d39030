"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than the space and the control characters tab, line
feed, vertical tab, form feed and carriage return.  The functions work on the UTF-8 bytes
of many texts together, so no Python code runs per word.  Equal words have equal hashes on
every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at a time, which bounds the memory of the arrays
SLICE = 4 << 20  # bytes of text handled together; a longer text is handled alone
_MULTIPLIER = 0x9E3779B97F4A7C15

#: Each byte, A-Z as a-z.
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random number for each byte; the second table reads A-Z as a-z, the third also every
#: digit as 0.
EXACT = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]
LOOSE = LOWER.copy()
LOOSE[48:58] = EXACT[48]

_up = _down = np.zeros(0, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the multiplier and of its inverse modulo 2**64."""
    global _up, _down
    if len(_up) < n:
        tables = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _up, _down = tables
    return _up, _down


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, table=EXACT) -> np.ndarray:
    """Hash of the bytes in each span; spans are in order and don't overlap."""
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        # Whole spans only; one longer than a block makes a block of its own.
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        low, high = int(start[i]), int(end[j - 1])
        up, down = _powers(max(BLOCK, high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        hashes[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return hashes


@dataclass
class Words:
    """The words of some texts: byte positions ``start`` and ``end`` in ``data``.

    Words of text ``i`` are those from ``first[i]`` up to ``first[i + 1]``; the text's own
    bytes lie from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, table=EXACT) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end, table)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))

    def strings(self, table: np.ndarray | None = None) -> pa.Array:
        """The bytes of every word, each byte replaced by its entry in ``table`` if given."""
        bounds = np.zeros(len(self.start) + 1, np.int64)
        np.cumsum(self.end - self.start, out=bounds[1:])
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.start] += 1
        inside[self.end] -= 1
        data = self.data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
        data = data if table is None else table[data]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.start), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, gap: np.ndarray = IS_SPACE) -> Words:
    """All words of ``texts``; ``gap`` tells for each byte whether it separates words."""
    data, offsets = text_bytes(texts)
    inside = ~gap[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[k : k + n]
    return mix(total)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of few bytes of text, so that arrays over a part stay small."""
    _, offsets = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
