"""The split of texts into pre-tokens, computed for whole chunks of texts at once.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Seen as marks on characters: a pre-token starts where the kind of character changes; the last white
space before other text stands alone, and joins that text if it is a plain space; an apostrophe that
starts a pre-token takes the ending of a contraction with it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from revcast.llm.textarrays import SpanHashes, Texts, mix

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_BLANK, _LETTER, _NUMBER, _OTHER = range(4)


def _members(pattern: str) -> list[int]:
    """The code points that match ``pattern`` in tiktoken, whose character tables may be newer than
    Python's: an encoding of single bytes returns just the text that its pattern matches."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return list(map(ord, bytes(single.encode_ordinary(every)).decode("utf-8")))


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_BLANK, r"\s")):
        kinds[_members(pattern)] = kind
    return kinds


class PreTokens:
    """The pre-tokens of a chunk of texts: their spans of characters, hashes and counts per text."""

    def __init__(self, column: pa.Array):
        texts = Texts(column)
        self.text = texts.data.tobytes().decode("utf-8")
        points = np.frombuffer(self.text.encode("utf-32-le"), dtype=np.uint32)
        before = np.zeros(len(texts.data) + 1, dtype=np.int64)
        np.cumsum((texts.data & 0xC0) != 0x80, out=before[1:])
        self.offsets = before[texts.offsets]
        self.starts = self._starts(points, self.offsets)
        self.ends = np.append(self.starts[1:], len(points)) if len(self.starts) else self.starts
        self.before = np.searchsorted(self.starts, self.offsets)
        self.hashes = SpanHashes(mix(points.astype(np.uint64) + np.uint64(1))).of(self.starts, self.ends)

    @staticmethod
    def _starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(points)
        if n == 0:
            return np.zeros(0, dtype=np.int64)
        kind = _kinds()[points]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        edge[n] = True
        start = edge[:n].copy()
        start[1:] |= kind[1:] != kind[:-1]
        blank = kind == _BLANK
        # The last white space before other text in the same document.
        last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~edge[1:n])
        start[last] = True
        start[last[points[last] == 0x20] + 1] = False
        quote = np.flatnonzero(start & (points == 0x27))
        for ending in CONTRACTIONS:
            size = len(ending)
            at = quote[quote + size < n]
            for k, letter in enumerate(ending, 1):
                at = at[(points[at + k] == ord(letter)) & ~edge[at + k]]
            start[at + 1] = False
            start[at[at + size + 1 < n] + size + 1] = True
            quote = np.setdiff1d(quote, at, assume_unique=True)
        return np.flatnonzero(start)

    def word(self, k: int) -> str:
        return self.text[self.starts[k] : self.ends[k]]
