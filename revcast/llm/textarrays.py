"""Whole batches of texts as numpy arrays: word spans and 64-bit hashes without a Python loop per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts come from Arrow batches; they are cut into chunks of half a megabyte, so a task's
memory follows the chunk (or the single longest text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 500_000

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: spreads every input bit over the 64 output bits."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking value for each byte, so that hashes do not depend on the bytes' own patterns.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    while len(_powers) < n:
        k = len(_powers)
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(_BASE, k, 1 << 64))])
        _inverse_powers = np.concatenate(
            [_inverse_powers, _inverse_powers * np.uint64(pow(_BASE_INVERSE, k, 1 << 64))]
        )
    return _powers, _inverse_powers


class SpanHashes:
    """64-bit hashes of any spans of a sequence of values, from one running sum over the sequence."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.powers, self.inverse = _power_tables(n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


class Texts:
    """The bytes of a chunk of texts, laid end to end, with the offset of each text."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        large = column.cast(pa.large_string())
        _, offsets, data = large.buffers()
        window = np.frombuffer(offsets, dtype=np.int64)[large.offset : large.offset + len(large) + 1]
        self.offsets = window - window[0]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[window[0] : window[-1]]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and per text the number of words before it."""
        n = len(self.data)
        if n == 0:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self.offsets), np.int64)
        inside = ~SPACE[self.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flags are set within each text."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``size`` bytes, one text at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(before, before[at] + size, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
