"""Vectorised text helpers for tasks: Arrow string columns as byte arrays, words and fingerprints.

Everything here works on one Arrow batch inside a task. Words are found with
byte tables, so multi-byte characters always belong to a word and a batch costs
a few array passes instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = bytes([0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words between white space, and of words made of digits, a-z and non-ASCII letters.
SPACED = ~np.isin(np.arange(256), list(SPACE))
ALNUM = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Word spans of a batch; the words of document i are `first[i]` to `first[i + 1]`."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def byte_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def cuts(texts: pa.Array, limit: int = 1 << 20) -> Iterator[slice]:
    """Cuts a string column into runs of rows of about `limit` bytes, which bounds a task's arrays."""
    _, offsets = byte_column(texts)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield slice(row, upto)
        row = upto
    # Python processes outlive their tasks, so they hand back what Arrow has freed.
    pa.default_memory_pool().release_unused()


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches cut by the bytes of one of their string columns."""
    for batch in batches:
        for rows in cuts(batch[column], limit):
            yield batch.slice(rows.start, rows.stop - rows.start)


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes of `kind` (a table of 256 flags) that do not cross documents."""
    inside = np.concatenate([[False], kind[data], [False]])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


#: Powers of _BASE and of its inverse, as far as any sequence of this process has needed them.
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if n > len(_powers[0]):
        steps = (np.full(max(1 << 12, 1 << (n - 1).bit_length()), x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
        _powers = tuple(np.cumprod(x) for x in steps)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Fingerprints:
    """64-bit fingerprints of any spans of one sequence, each in constant time from prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        """values: bytes, or fingerprints of words."""
        self.up, self.down = _powers_for(len(values) + 1)
        terms = _VALUES[values] if values.dtype == np.uint8 else values.copy()
        terms *= self.up[: len(values)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all spans of `length`, by start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:][:n] - self.sums[:n]) * self.down[:n] + np.uint64(length))


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: row i holds values[first[i]:first[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))
