"""Token ids of texts under a tokenizer file, equal to those of the ``tokenizers`` library.

For byte-level BPE files of the usual kind the ids come from ``tiktoken``, which merges the
same pairs by the same ranks in a quarter of the time.  Any other file, and any text that it
can't split (white space of a million characters), goes to the ``tokenizers`` library.

Huge texts are encoded in chunks that overlap, so that memory stays small whatever the
length.  Two neighbouring chunks are joined at a boundary that both have and that holds
whatever stands around it: no token of such a file reaches from other text into white
space, so a token always begins where white space follows something else.  An overlap
without such a place is widened until it has one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CHUNK = 32_768  # characters
OVERLAP = 256
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SEAM = re.compile(r"(?<=\S)(?=[ \n])")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _ranks(file: dict) -> dict[bytes, int] | None:
    """Token bytes by id, if ids tell the order of merges and the split is the usual one."""
    model, before = file["model"], file.get("pre_tokenizer") or {}
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if model["type"] != "BPE" or any(before.get(k) != v for k, v in usual.items()) or file.get("normalizer"):
        return None
    if any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")):
        return None
    if any(t[k] for t in file["added_tokens"] for k in ("single_word", "lstrip", "rstrip")) or any(re.search(r"\s", t["content"]) for t in file["added_tokens"]):
        return None
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if any(model["vocab"].get(m) != 256 + i for i, m in enumerate(merges)):
        return None
    letters = _byte_letters()
    special = {t["content"] for t in file["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class Encoder:
    """Encodes with the file at ``path``; special strings inside texts become their tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.fast = None
        if ranks := _ranks(file):
            import tiktoken

            self.fast = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
            self.width = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, np.int64)
            self.width[list(ranks.values())] = [len(t) for t in ranks]
            self.width[list(self.special.values())] = [len(t.encode()) for t in self.special]

    def whole(self, text: str) -> np.ndarray:
        """Ids of ``text``, encoded at once."""
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
            except ValueError:  # its pattern engine gives up on very long white space
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[np.ndarray]:
        """Ids of ``text``, in arrays that follow each other."""
        begin = skip = 0  # the chunk's first character, and its first bytes that are done
        while self.fast and begin + chunk + overlap < len(text):
            following, wide = begin + chunk, overlap
            while True:
                end = following + wide
                ids, edges = self._edges(text[begin:end])
                if end >= len(text):
                    yield ids[edges[:-1] >= skip]
                    return
                if seam := self._seam(text, begin, following, end, edges):
                    break
                wide *= 2
            yield ids[(edges[:-1] >= skip) & (edges[:-1] < seam[0])]
            begin, skip = following, seam[1]
        if not skip:
            yield self.whole(text)
        else:
            ids, edges = self._edges(text[begin:])
            yield ids[edges[:-1] >= skip]

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the byte at which each begins, with the end of the text as the last."""
        ids = self.whole(text)
        return ids, np.append(0, np.cumsum(self.width[ids]))

    def _seam(self, text: str, begin: int, following: int, end: int, edges: np.ndarray) -> tuple[int, int] | None:
        """A stable boundary in the overlap that both chunks have, as the byte in each."""
        _, others = self._edges(text[following:end])
        for found in _SEAM.finditer(text, following + 1, end):
            here = len(text[begin : found.start()].encode())
            there = len(text[following : found.start()].encode())
            if edges[np.searchsorted(edges, here)] == here and others[np.searchsorted(others, there)] == there:
                return here, there
        return None


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once in each process."""
    return Encoder(path)
