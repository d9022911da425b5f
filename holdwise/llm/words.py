"""Vectorised access to the bytes, words and lines of an Arrow text column.

The text of a whole batch lies end to end in one buffer, so each step below is
a numpy pass over all documents at once. Words are runs of bytes other than
ASCII white space; those byte values never occur inside a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Text bytes handled at once in a task; longer documents come alone.
SLICE_BYTES = 1 << 20

_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = (1_532_489_203, 874_120_391)
_BYTE_CODES = np.random.default_rng(20240601).integers(1, 2**31 - 19, 256, dtype=np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES):
    """Cut batches by rows so that each part holds about ``max_bytes`` of text, or one longer document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the offsets of its rows in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def count_in_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted ``positions`` fall into each row."""
    return np.diff(np.searchsorted(positions, offsets))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, prime: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo ``prime``, from zero on."""
    found = np.ones(1, np.uint64)
    while len(found) < size:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    return found


class RollingHash:
    """62-bit hashes of any substrings of one buffer, from sums of weighted byte codes modulo two primes.

    Modulo a power of two, some texts of two letters collide whatever the weights are.
    """

    _tables: list[tuple[np.ndarray, np.ndarray]] = []

    def __init__(self, data: np.ndarray):
        if not self._tables or len(self._tables[0][0]) <= len(data):
            size = max(len(data) + 1, 2 * SLICE_BYTES)
            RollingHash._tables = [
                (_powers(base, prime, size), _powers(pow(base, -1, prime), prime, size)) for base, prime in zip(_BASES, _PRIMES)
            ]
        codes, self.sums = _BYTE_CODES[data], []
        for prime, (powers, _) in zip(_PRIMES, self._tables):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(codes * powers[: len(data)] % np.uint64(prime), out=sums[1:])  # below 2**64 for 8 GB of text
            self.sums.append(sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        result = np.zeros(len(starts), np.uint64)
        for prime, sums, (_, inverse) in zip(_PRIMES, self.sums, self._tables):
            part = (sums[ends] - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime)
            result = result << np.uint64(31) | part
        return _mix(result)


@dataclass
class Spans:
    """Words or lines of a batch, in text order: byte ranges, and where each row's first one stands."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Spans:
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    first[offsets[:-1][filled]] = solid[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = solid[offsets[1:][filled] - 1]
    starts = np.flatnonzero(first)
    return Spans(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def lines_of(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Parts between newlines, without them; a row of n newlines has n + 1 lines."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    bounds = np.concatenate([[0], np.cumsum(count_in_rows(breaks, offsets) + 1)])
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    return Spans(starts, ends, bounds)


def repeats_in_rows(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Marks each item whose code stood earlier in the same row."""
    order = np.lexsort((codes, rows))
    same = (rows[order][1:] == rows[order][:-1]) & (codes[order][1:] == codes[order][:-1])
    marks = np.zeros(len(codes), bool)
    marks[order[1:][same]] = True  # lexsort is stable: the first of equals comes first
    return marks

