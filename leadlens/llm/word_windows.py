"""Hashes of word windows for many texts at once."""

from __future__ import annotations

from itertools import chain

import numpy as np

TOP = np.iinfo(np.uint64).max
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, 2 and so on, at least ``size`` of them; the longest table is kept."""
    if len(_known_powers.get(base, ())) < size:
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        _known_powers[base] = np.cumprod(powers, dtype=np.uint64)
    return _known_powers[base]


class WordWindows:
    """The words of some UTF-8 texts in one sequence, and hashes of any stretch of them.

    Two polynomial prefix sums over the bytes give the hash of a window from
    its two ends, whatever its length.  Words are separated by ASCII white
    space, which does not count.
    """

    def __init__(self, texts: list[bytes | None]):
        self.words = [text.split() if text else [] for text in texts]
        self.counts = np.array([len(w) for w in self.words], np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        data = np.frombuffer(b" ".join(chain.from_iterable(self.words)), np.uint8)
        gaps = np.flatnonzero(data == 0x20)
        self.starts, self.ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        size = 1 << int(len(data) + 1).bit_length()
        self.sums = []
        for base in MULTIPLIERS:
            letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(letters[data] * _powers(base, size)[:len(data)], out=sums[1:])
            self.sums.append((sums, _powers(pow(base, -1, 1 << 64), size)))

    def __len__(self) -> int:
        return len(self.doc)

    def fits(self, at: np.ndarray, length: int) -> np.ndarray:
        """Whether windows that start at these words end inside the same text."""
        return at + length <= (self.first + self.counts)[self.doc[at]]

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        start, end = self.starts[at], self.ends[at + length - 1]
        one, other = ((sums[end] - sums[start]) * back[start] for sums, back in self.sums)
        return mix(mix(one) + other)


def sliding(combine: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``combine`` over every ``span`` neighbouring values, by doubling."""
    size = 1
    while size * 2 <= span:
        values = combine(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return combine(values[:len(values) - rest], values[rest:]) if rest else values


def local_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Whether each value is the smallest of some ``span`` neighbours that include it."""
    edge = np.full(span - 1, TOP)
    smallest = sliding(np.minimum, np.concatenate((edge, values, edge)), span)
    return sliding(np.maximum, smallest, span) == values
