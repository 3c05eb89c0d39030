"""Counts over whole texts that quality rules and quality models both use."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from llm.words import IS_SPACE, Words, hash_spans, mix, sums, windows

SYMBOLS = b"[#*$%&|<>]"  # counted as symbols, without the brackets
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS[1:-1])] = True


def repeats(keys: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it found again in its group, and is it equal to an earlier one."""
    keys = keys ^ mix(groups.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)  # is it equal to the key before it
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


@dataclass
class Lines:
    """The lines of some texts that hold a word; lines are what lies between line feeds.

    ``text`` has the index of each line's text and ``at`` its number there, from 0, empty
    lines included.  Words of line ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    at: np.ndarray
    bounds: np.ndarray


def split_lines(words: Words) -> Lines:
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.union1d(words.offsets[:-1], breaks + 1)
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    end = end - (words.data[end - 1] == 0x0A)
    bounds = np.searchsorted(words.start, np.append(start, len(words.data)))
    full = np.diff(bounds) > 0
    start, end = start[full], end[full]
    text = np.searchsorted(words.offsets, start, "right") - 1
    at = np.searchsorted(breaks, start) - np.searchsorted(breaks, words.offsets[text])
    return Lines(start, end, text, at, np.append(bounds[:-1][full], len(words.start)))


def base_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines and repeated words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text.
    ``n_repeat_words`` counts words inside windows of three words that the text holds
    twice or more, the first of them included.
    """
    letters = (words.data & 0xC0) != 0x80  # the first byte of each character
    lines = split_lines(words)
    _, later = repeats(hash_spans(words.data, lines.start, lines.end), lines.text)
    owner = words.text_of_word()
    triples = windows(hashes, 3)
    whole = owner[:-2] == owner[2:] if len(triples) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    twice, _ = repeats(triples[at], owner[at])
    marked = np.zeros(len(hashes), bool)
    for k in range(3):
        marked[at[twice] + k] = True
    n = len(words.offsets) - 1
    return {
        "n_words": np.diff(words.first).astype(np.int64),
        "word_chars": sums(letters & ~IS_SPACE[words.data], words.offsets),
        "n_symbols": sums(_IS_SYMBOL[words.data], words.offsets),
        "n_dup_lines": np.bincount(lines.text[later], minlength=n).astype(np.int64),
        "n_repeat_words": sums(marked, words.first),
    }
