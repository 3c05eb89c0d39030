"""Secrets in texts: keys and tokens by their form, passwords by how hard they are to guess.

Fixed patterns find assigned values, access keys and long hexadecimal strings.  Passwords have no
form of their own, so values in a credential context (``pwd: ...``, ``the passphrase is ...``,
``scheme://user:...@host``) are judged by what guessing them would cost.  A value is split into
common words, dates, repeats, keyboard walks and characters tried one by one, in the way that
makes all guesses together fewest.  If even that needs too many, the value is a secret and not
a placeholder or an ordinary word.

How common words are is counted over the documents themselves.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import new_run_dir, write_table
from llm.words import LOWER_CASE, slices, split_words

MIN_GUESSES = 8.0  # decimal logarithm of the guesses from which on a value is a secret
COMMON_WORDS = 20_000  # how many words guessing begins with
WORD_LENGTHS = range(3, 25)

KINDS = ["assign", "access", "hex", "password"]
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A word for a credential and the value that follows it, or a password within an address.
_CONTEXT = re.compile(
    r"""(?ai:\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_ -]?key|private[_ -]?key|login))\b"""
    r"""["']?\x20{0,4}(?:(?P<sign>=>|[:=])\x20{0,4}|(?:is|was)\x20{1,4})["'`]?(?P<value>[^\s"'`<>]{4,})"""
    r"""|://[^\s/:@]{1,200}:(?P<inside>[^\s/@]{4,})@"""
)

#: Keys as they stand on a keyboard, and letters in order.
_ROWS = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
_KEY = {key: (row, place) for row, keys in enumerate(_ROWS) for place, key in enumerate(keys)}
#: Characters that stand for letters.
_LOOKALIKE = str.maketrans("4@310$57", "aaeiosst")

_YEARS = 150
_DATE = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)", re.A)
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
_PART = math.log10(5)  # each part is one of five kinds


def _charset(value: str) -> int:
    """How many characters would have to be tried at each place."""
    kinds = ((10, "0-9"), (26, "a-z"), (26, "A-Z"), (33, r"\x20-/:-@\[-`{-~"), (100, r"\x80-\U0010ffff"))
    return sum(n for n, chars in kinds if re.search(f"[{chars}]", value)) or 33


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the fewest guesses that find ``value``; ``ranks`` has common words.

    The time grows with the length of the value, as words and repeated blocks have a longest length.
    """
    n, single = len(value), math.log10(_charset(value))
    lower = value.lower() if len(value.lower()) == n else value
    plain = lower.translate(_LOOKALIKE)
    spans: dict[int, list[tuple[int, float]]] = {}  # by their end: begin and cost
    for m in _DATE.finditer(value):
        spans.setdefault(m.end(), []).append((m.start(), math.log10(_YEARS * (372 if len(m[0]) > 4 else 1))))
    for m in _REPEAT.finditer(value):
        spans.setdefault(m.end(), []).append((m.start(), len(m[1]) * single + math.log10(len(m[0]) // len(m[1]))))

    best = [0.0] + [math.inf] * n  # of the first i characters
    tried, walk, step = math.inf, math.inf, None  # with the last part tried one by one, or a walk
    for end in range(1, n + 1):
        tried = min(tried, best[end - 1] + _PART) + single
        found = tried
        # A walk goes on to a neighbouring key; keeping its direction costs nothing more.
        move = _move(lower[end - 2], lower[end - 1]) if end > 1 else None
        begun = best[end - 2] + _PART + math.log10(len(_KEY)) if end > 1 else math.inf
        turned = math.log10(8)
        if move is None:
            walk = math.inf
        else:
            walk = min(walk + (0.0 if move == step else turned), begun + turned)
            found = min(found, walk)
        step = move
        for begin, cost in spans.get(end, ()):
            found = min(found, best[begin] + _PART + cost)
        for length in WORD_LENGTHS:
            if length > end:
                break
            if best[end - length] + _PART >= found:
                continue
            word = plain[end - length : end]
            if (rank := ranks.get(word) or ranks.get(lower[end - length : end])) is not None:
                changed = sum(map(str.__ne__, value[end - length : end], word))
                found = min(found, best[end - length] + _PART + math.log10(rank) + min(changed, length - changed + 1) * math.log10(2))
        best[end] = found
    return best[n]


def _move(a: str, b: str) -> tuple[int, int] | None:
    """The step from one key to the next one on the keyboard or in the alphabet, if it is one."""
    if a in _KEY and b in _KEY:
        rows, places = _KEY[b][0] - _KEY[a][0], _KEY[b][1] - _KEY[a][1]
        if max(abs(rows), abs(places)) == 1:
            return rows, places
    return (9, ord(b) - ord(a)) if a.isalnum() and b.isalnum() and abs(ord(b) - ord(a)) == 1 else None


def _spans(text: str, ranks: dict[str, int], min_guesses: float) -> list[tuple[int, int, int, float | None]]:
    """Kind, begin, end and cost of every secret, by begin and then kind."""
    found = []
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            found.append((m.start(), 0, m.end(), guess_cost(m[1], ranks)))
    found += [(m.start(), 1, m.end(), None) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None) for m in _HEX.finditer(text)]
    known = sorted((begin, end) for begin, _, end, _ in found)
    for m in _CONTEXT.finditer(text):
        name = "value" if m["value"] else "inside"
        value = m[name].rstrip(".,;:!?)]}") if name == "value" else m[name]
        begin, end = m.start(name), m.start(name) + len(value)
        # After "is" and "was" ordinary words follow, so only mixed values count there.
        if name == "value" and not m["sign"] and not re.search(r"[^\W\d_][\d\W_]|\d[^\W\d]", value):
            continue
        if any(a < end and begin < b for a, b in known):
            continue
        if (cost := guess_cost(value, ranks)) >= min_guesses:
            found.append((begin, 3, end, cost))
    return [(kind, begin, end, cost) for begin, kind, end, cost in sorted(found, key=lambda s: s[:3])]


_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def common_words(docs: DataFrame, *, text: str = "text", limit: int = COMMON_WORDS) -> dict[str, int]:
    """The most frequent words of all ``docs``, with their rank from 1; ties by code point."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), _NO_LETTER)
                length = words.end - words.start
                fits = pa.array((length >= WORD_LENGTHS.start) & (length < WORD_LENGTHS.stop))
                coded = pc.value_counts(words.strings(LOWER_CASE).filter(fits))
                yield pa.RecordBatch.from_arrays([coded.field("values").cast(pa.large_string()).cast(pa.string()), coded.field("counts")], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = write_table(counted, new_run_dir(docs.sparkSession, "common_words"))
    # Only words of the most frequent size classes are sorted, so tasks send few others to the driver.
    least, found = 1, 0
    for digits, n in sorted(counted.groupBy(F.length(F.bin("n"))).count().collect(), reverse=True):
        least, found = 1 << (digits - 1), found + n
        if found >= limit:
            break
    counted = counted.where(F.col("n") >= least)
    return {r["word"]: i for i, r in enumerate(counted.orderBy(F.desc("n"), "word").limit(limit).collect(), 1)}


def find_secrets(docs: DataFrame, ranks: dict[str, int], *, min_guesses: float = MIN_GUESSES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row of ``docs``.

    ``secrets`` has the kind, begin, end (exclusive, in code points) and, for values judged by it, the
    guess cost of each secret, by begin and then in the order of ``KINDS``.  ``ranks`` has the rank
    of common words.  A null or empty text has no secrets.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_spans(t.as_py() or "", ranks, min_guesses) for t in batch.column("text")]
            kind, begin, end, cost = zip(*itertools.chain.from_iterable(found)) if any(found) else [()] * 4
            names = pa.array(KINDS).take(pa.array(kind, pa.int32()))
            items = pa.StructArray.from_arrays([names, pa.array(begin, pa.int64()), pa.array(end, pa.int64()), pa.array(cost, pa.float64())], ["kind", "begin", "end", "guesses"])
            bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), items)], ["doc_id", "secrets"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, secrets array<struct<kind:string,begin:bigint,end:bigint,guesses:double>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
