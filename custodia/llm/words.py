"""Vectorised word, line and shingle hashing over whole Arrow columns of text.

A word is a run of UTF-8 bytes other than space and the control characters 0x09 to 0x0D.
Texts are hashed where they lie in the Arrow buffer: a polynomial hash modulo 2**64 over
random byte values gives every substring's hash from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, so memory does not follow batch size;
# a single longer text forms its own slice.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@cache
def byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 65536), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps)
    return known[:n]


class RollingHash:
    """Hash of any range of ``data``, bytes or 64-bit hashes of words, in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = byte_values(fold_case)[data] if data.dtype == np.uint8 else data
        np.cumsum(values * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end); equal bytes at any two places give equal hashes."""
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


@dataclass
class Slice:
    """Some texts as one byte array. ``offsets`` has one entry more than there are texts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the number of words before it.

        ``between`` marks the bytes that separate words.
        """
        inside = ~between[self.data]
        edges = np.zeros(len(self.data) + 1, bool)
        edges[self.offsets] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (~before | edges))
        ends = np.flatnonzero(before & (~after | edges))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def count(self, marks: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def slices(column: pa.Array) -> Iterator[Slice]:
    """The texts of an Arrow string column (null: empty) in slices of bounded size."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and for each text the number before it."""
    n = max(0, len(hashes) - width + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(BASE) + hashes[k:k + n]
    whole = np.ones(n, bool)
    for k in range(1, width):  # a run that reaches over the start of the next text
        at = first_word[1:-1] - k
        whole[at[(at >= 0) & (at < n)]] = False
    counts = np.maximum(0, np.diff(first_word) - width + 1)
    return mixed(joined[whole]), np.concatenate(([0], np.cumsum(counts)))
