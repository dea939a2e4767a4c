"""Fingerprints of substrings and words, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GROUP_BYTES = 2_000_000
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

U = np.uint64


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: nearby numbers become unrelated ones."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


class Fingerprints:
    """64-bit fingerprints of any substring of a buffer, from running sums.

    A byte's random number times a power of an odd factor, summed; dividing
    by the power at the start makes equal strings equal wherever they stand.
    """

    FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
    powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, which: int):
        factor = self.FACTORS[which]
        if which not in self.powers or len(self.powers[which][0]) <= len(data):
            n = max(len(data) + 1, GROUP_BYTES + 1)
            inverse = pow(factor, -1, 1 << 64)
            self.powers[which] = tuple(
                np.cumprod(np.r_[U(1), np.full(n, f, U)]) for f in (factor, inverse))
        up, self.down = self.powers[which]
        numbers = mixed_bits(np.arange(1, 257, dtype=U) * U(factor))
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum(numbers[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed_bits((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, size: int) -> np.ndarray:
        """Fingerprints of all substrings of one size."""
        n = len(self.sums) - size
        return mixed_bits((self.sums[size:] - self.sums[:n]) * self.down[:n])


def text_buffers(column: pa.Array):
    """UTF-8 bytes of consecutive texts in slices of about GROUP_BYTES: (first row, data, offsets)."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + GROUP_BYTES, "right")) - 1)
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def words_of(data: np.ndarray, offsets: np.ndarray):
    """Start and end of every word in the buffer, and the number of words of each text.

    Words are runs of characters other than space, tab and line breaks.
    """
    inside = ~BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]] | edge[:-1])) if len(data) else []
    ends = np.flatnonzero(inside & (np.r_[~inside[1:], True] | edge[1:])) + 1 if len(data) else []
    starts, ends = np.asarray(starts, np.int64), np.asarray(ends, np.int64)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))
