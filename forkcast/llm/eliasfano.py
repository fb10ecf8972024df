"""Elias-Fano coding of growing number sequences: about two bits a value beyond what their spread needs.

The low bits of each value are stored as they are. The high bits are stored as a bit vector with one set bit per value
and one unset bit per step of the high part, so a value is found by selecting the n-th set or unset bit.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
PACK_AT_ONCE = 1 << 16


class EliasFano:
    """A sequence that never falls, in two bit vectors: ``get`` reads by index, ``find`` searches a value."""

    def __init__(self, low: np.ndarray, high: np.ndarray, shape: np.ndarray):
        self.low, self.high, self.shape = low, high, shape
        self.size, self.width = int(shape[0]), int(shape[1])
        ones = np.bitwise_count(high).astype(np.int64)
        self.before = {True: np.concatenate([[0], np.cumsum(ones)]), False: np.concatenate([[0], np.cumsum(64 - ones)])}

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(U64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = []
        for at in range(0, n, PACK_AT_ONCE):
            bits = np.unpackbits(values[at : at + PACK_AT_ONCE, None].view(np.uint8), axis=1, bitorder="little")
            low.append(np.packbits(bits[:, :width], bitorder="little"))
        low = np.concatenate([*low, np.zeros(16, np.uint8)])
        steps = (values >> U64(width)).astype(np.int64)
        marks = np.zeros(((int(steps[-1]) if n else 0) + n + 2 + 63) // 64 * 64, bool)
        marks[steps + np.arange(n)] = True
        high = np.packbits(marks, bitorder="little").view(U64)
        return cls(low[: len(low) // 8 * 8].view(U64), high, np.array([n, width], np.int64))

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        return {f"{name}_low": self.low, f"{name}_high": self.high, f"{name}_shape": self.shape}

    @classmethod
    def from_arrays(cls, name: str, arrays: dict[str, np.ndarray]) -> EliasFano:
        return cls(*(arrays[f"{name}_{part}"] for part in ("low", "high", "shape")))

    def _select(self, bit: bool, nth: np.ndarray) -> np.ndarray:
        """Position of the nth (from 0) set or unset bit."""
        before = self.before[bit]
        at = np.minimum(np.searchsorted(before, nth, "right") - 1, len(self.high) - 1)
        word = self.high[at] if bit else ~self.high[at]
        left = nth - before[at]
        inside = np.zeros(len(nth), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(word & U64((1 << half) - 1)).astype(np.int64)
            skip = left >= count
            left -= count * skip
            word = np.where(skip, word >> U64(half), word)
            inside += half * skip
        return 64 * at + inside

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index.astype(np.int64) * self.width
        at, shift = bit >> 6, (bit & 63).astype(U64)
        upper = np.where(shift > 0, self.low[at + 1] << ((U64(64) - shift) & U64(63)), U64(0))
        return ((self.low[at] >> shift) | upper) & U64((1 << self.width) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        return ((self._select(True, index) - index).astype(U64) << U64(self.width)) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value's first occurrence, or -1: selects the values with the same high part, then bisects."""
        high = values >> U64(self.width)
        low = values & U64((1 << self.width) - 1)
        inside = high < U64(self.before[False][-1])
        high = np.where(inside, high, U64(0)).astype(np.int64)
        begin = np.where(high > 0, self._select(False, np.maximum(high - 1, 0)) - high + 1, 0)
        end = np.where(inside, self._select(False, high) - high, begin)
        begin, end = np.minimum(begin, self.size), np.minimum(end, self.size)
        last = end.copy()
        while (todo := np.flatnonzero(begin < end)).size:
            middle = (begin[todo] + end[todo]) // 2
            right = self._low(middle) < low[todo]
            begin[todo] = np.where(right, middle + 1, begin[todo])
            end[todo] = np.where(right, end[todo], middle)
        found = begin < last
        found[found] = self._low(begin[found]) == low[found]
        return np.where(found, begin, -1)
