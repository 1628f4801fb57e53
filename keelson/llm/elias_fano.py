"""Sorted integers in little more than their low bits, searchable without unpacking.

The low bits of every value are stored as they are. The high bits become a string of bits: for each
possible high part a zero, after a one for each value that has it. The place of a zero thus
tells where the values of a high part end, which makes it a table of monotone pointers as well.
All look-ups take arrays of queries.
"""

from __future__ import annotations

import tempfile

import numpy as np

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
# The place of the k-th one in a byte, for all bytes and k.
_PLACES = np.array([([i for i in range(8) if byte >> i & 1] + [8] * 8)[:8] for byte in range(256)], np.uint8)


def mapped(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays as read-only views of one memory-mapped file, which goes when they do."""
    views = []
    with tempfile.TemporaryFile() as file:
        for array in arrays:
            file.write(array.tobytes())
        file.flush()
        at = 0
        for array in arrays:
            views.append(np.memmap(file, array.dtype, "r", at, array.shape) if array.size else array)
            at += array.nbytes
    return views


class SortedValues:
    """Distinct sorted unsigned integers; ``low_bits`` (32 or 48) are kept whole."""

    def __init__(self, values: np.ndarray, low_bits: int):
        self._low_bits = np.uint64(low_bits)
        high = (values >> self._low_bits).astype(np.int64)
        parts = int(high[-1]) + 1 if len(values) else 0
        # One bit each for values, set to zero; the ends of high parts are the ones, so
        # that a single select finds them.
        ends = np.searchsorted(high, np.arange(parts), side="right") + np.arange(parts)
        bits = np.zeros(len(values) + parts, np.uint8)
        bits[ends] = 1
        packed = np.packbits(bits, bitorder="little")
        before = np.concatenate([[0], np.cumsum(_ONES[packed], dtype=np.int64)]).astype(np.uint32)
        middle = (values >> np.uint64(32)).astype(np.uint16) if low_bits > 32 else np.empty(0, np.uint16)
        self._packed, self._before, self._low, self._middle = mapped(
            packed, before[::8].copy(), values.astype(np.uint32), middle
        )
        self._parts = parts

    def _starts(self, part: np.ndarray) -> np.ndarray:
        """Where the values of each high part begin."""
        rank = np.maximum(part - 1, 0)
        group = np.searchsorted(self._before, rank, side="right") - 1
        byte = group * 8
        left = rank - self._before[group]
        for _ in range(7):
            ones = _ONES[self._packed[np.minimum(byte, len(self._packed) - 1)]]
            further = left >= ones
            stay = further & (byte < len(self._packed) - 1)
            left = left - np.where(stay, ones, 0)
            byte = byte + stay
            if not stay.any():
                break
        place = byte * 8 + _PLACES[self._packed[byte], left]
        return np.where(part > 0, place - rank, 0)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """The index of each query among the values, or -1.

        The high part narrows the search to its own values; the successor of the query's
        low bits among them is then found by halving.
        """
        found = np.full(len(queries), -1, np.int64)
        high = (queries >> self._low_bits).astype(np.int64)
        inside = np.flatnonzero(high < self._parts)
        if not len(inside):
            return found
        low = queries[inside] & ((np.uint64(1) << self._low_bits) - np.uint64(1))
        start, end = self._starts(high[inside]), self._starts(high[inside] + 1)
        first, last = start, end
        while (open_ := first < last).any():
            half = (first + last) // 2
            less = open_ & (self._lows(np.minimum(half, len(self._low) - 1)) < low)
            first = np.where(less, half + 1, first)
            last = np.where(open_ & ~less, half, last)
        hit = (first < end) & (self._lows(np.minimum(first, len(self._low) - 1)) == low)
        found[inside[hit]] = first[hit]
        return found

    def _lows(self, at: np.ndarray) -> np.ndarray:
        low = self._low[at].astype(np.uint64)
        return low | (self._middle[at].astype(np.uint64) << np.uint64(32)) if len(self._middle) else low
