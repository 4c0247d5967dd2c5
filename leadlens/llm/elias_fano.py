"""Sorted numbers in little space, searchable without unpacking them."""

from __future__ import annotations

import tempfile

import numpy as np

ONE = np.uint64(1)


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file that vanishes with its last user."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        np.ascontiguousarray(values).tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A non-decreasing sequence of 64-bit numbers.

    The low bits of each number are stored as they are.  The high bits are
    stored as a bit string: for each value of the high part, a one per number
    that has it and then a zero.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        spread = int(values[-1]) // self.size if self.size else 0
        self.low_bytes = min((max(spread.bit_length() - 1, 0) + 7) // 8, 7)
        self.shift = np.uint64(8 * self.low_bytes)
        self.low = mapped(values.view(np.uint8).reshape(-1, 8)[:, :self.low_bytes].copy())
        high = (values >> self.shift).astype(np.int64)
        self.top = int(high[-1]) if self.size else -1
        bits = np.zeros(-(-(self.size + self.top + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.words = mapped(words)
        self.zeros = np.append(0, np.cumsum(64 - np.bitwise_count(words).astype(np.int64)))

    @staticmethod
    def _select(words: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The place of the set bit with this number, counted from 0, in each 64-bit word."""
        place = np.zeros(len(words), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count((words >> place.astype(np.uint64)) & np.uint64((1 << step) - 1)).astype(np.int64)
            skip = number >= part
            number, place = number - part * skip, place + step * skip
        return place

    def _upto(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part of ``high`` or less (-1 for none)."""
        wanted = np.clip(high, 0, max(self.top, 0))
        block = np.searchsorted(self.zeros, wanted, side="right") - 1
        place = self._select(~self.words[block], wanted - self.zeros[block])
        return np.where(high < 0, 0, np.where(high > self.top, self.size, block * 64 + place - wanted))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these positions."""
        ones = np.arange(0, 64 * len(self.words) + 1, 64) - self.zeros
        block = np.searchsorted(ones, at, side="right") - 1
        place = self._select(self.words[block], at - ones[block])
        return ((block * 64 + place - at).astype(np.uint64) << self.shift) | self._low(at)

    def _low(self, at: np.ndarray) -> np.ndarray:
        low = np.zeros((len(at), 8), np.uint8)
        low[:, :self.low_bytes] = self.low[at]
        return low.view(np.uint64).ravel()

    def successor(self, keys: np.ndarray) -> np.ndarray:
        """The position of the first number that is at least each key."""
        return self._search(keys.astype(np.uint64))[0]

    def _search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Successors, and where the numbers with the same high bits as each key end."""
        high, low = (keys >> self.shift).astype(np.int64), keys & ((ONE << self.shift) - ONE)
        start, limit = self._upto(high - 1), self._upto(high)
        end, left = limit.copy(), np.flatnonzero(start < limit)
        while len(left):
            middle = (start[left] + end[left]) // 2
            below = self._low(middle) < low[left]
            start[left] = np.where(below, middle + 1, start[left])
            end[left] = np.where(below, end[left], middle)
            left = left[start[left] < end[left]]
        return start, limit

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        keys = keys.astype(np.uint64)
        at, limit = self._search(keys)
        found = np.full(len(keys), -1, np.int64)
        inside = np.flatnonzero(at < limit)  # else the successor has other high bits
        equal = self._low(at[inside]) == (keys[inside] & ((ONE << self.shift) - ONE))
        found[inside[equal]] = at[inside[equal]]
        return found
