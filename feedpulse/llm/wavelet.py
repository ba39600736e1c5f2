"""A wavelet matrix over integers: bit-planes with rank and select.

Plane 0 holds the highest bit of every value.  After each plane the values are
reordered, those with a zero bit first, so that the values with a common prefix
of bits lie together.  All operations take and return whole arrays.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts ones before any position."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        words = np.zeros(size // 64 + 1, "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        self.words = words
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(words), out=self.before[1:])

    @classmethod
    def of(cls, flags: np.ndarray) -> Bits:
        return cls(np.packbits(flags, bitorder="little"), len(flags))

    def flags(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """The number of ones before each position."""
        word = at >> 6
        low = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def select(self, bit: int, k: np.ndarray) -> np.ndarray:
        """The position of the k-th one (or zero), counted from 0, by bisection over rank."""
        low, high = np.zeros(len(k), np.int64), np.full(len(k), self.size, np.int64)
        while len(k) and (high - low).max() > 1:
            mid = (low + high) // 2
            seen = self.rank(mid)
            left = (seen if bit else mid - seen) > k
            high, low = np.where(left, mid, high), np.where(left, low, mid)
        return low


class WaveletMatrix:
    def __init__(self, planes: list[Bits], size: int):
        self.planes, self.size = planes, size
        self.zeros = [size - int(p.before[-1]) for p in planes]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """``values`` are unsigned integers below ``2 ** bits``."""
        planes = []
        for level in reversed(range(bits)):
            ones = (values >> values.dtype.type(level)) & values.dtype.type(1) == 1
            planes.append(Bits.of(ones))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(planes, len(values))

    def decode(self, dtype=np.uint32) -> np.ndarray:
        """All values in their original order."""
        values = np.zeros(self.size, dtype)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones, merged = plane.flags(), np.empty(self.size, dtype)
            merged[~ones] = values[:zeros]
            merged[ones] = values[zeros:] | dtype(1 << level)
            values = merged
        return values

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        at, value = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane, zeros in zip(self.planes, self.zeros, strict=True):
            one, rank = plane.get(at), plane.rank(at)
            value = value * 2 + one
            at = np.where(one, zeros + rank, at - rank)
        return value

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its position."""
        start, at = np.zeros(len(at), np.int64), np.asarray(at, np.int64)
        top = len(self.planes) - 1
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            one = (values >> (top - level)) & 1 == 1
            a, b = plane.rank(start), plane.rank(at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def places(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank plus a constant of each value, for half the work: only its differences have a meaning."""
        top = len(self.planes) - 1
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            ones = plane.rank(at)
            at = np.where((values >> (top - level)) & 1 == 1, zeros + ones, at - ones)
        return at

    def occurrences(self, value: int) -> np.ndarray:
        """The positions that hold ``value``, ascending."""
        steps, start, end = [], np.zeros(1, np.int64), np.full(1, self.size, np.int64)
        for level, (plane, zeros) in enumerate(zip(self.planes, self.zeros, strict=True)):
            one = value >> (len(self.planes) - 1 - level) & 1
            a, b = plane.rank(start), plane.rank(end)
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
            steps.append((plane, zeros, one))
        at = np.arange(start[0], end[0])
        for plane, zeros, one in reversed(steps):
            at = plane.select(one, at - zeros if one else at)
        return at
