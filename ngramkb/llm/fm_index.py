"""A compressed full-text index over word numbers: the Burrows-Wheeler transform
of many texts in a wavelet matrix, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The start of each suffix in sorted order, by prefix doubling.

    Every text must end in a 0, and zeros count as different from one another, so
    that sorting ends after about log2 of the longest repeat.
    """
    ends = np.cumsum(symbols == 0)
    rank = np.where(symbols == 0, ends - 1, symbols + ends[-1])
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        order = np.lexsort((after, rank))
        a, b = rank[order], after[order]
        new = np.concatenate([[0], np.cumsum((a[1:] != a[:-1]) | (b[1:] != b[:-1]))])
        rank = np.empty(len(order), np.int64)
        rank[order] = new
        if new[-1] == len(order) - 1:
            return order
        step *= 2


class _Bits:
    """A bit vector that counts the ones before any place: n bits and n / 2 more."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(np.pad(bits, (0, -len(bits) % 64 + 64)), bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        rest = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & rest)


class FMIndex:
    """``symbols`` are whole numbers from 1 to ``top``; each text ends in a 0."""

    def __init__(self, symbols: np.ndarray, top: int):
        last = symbols[suffix_order(symbols) - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.levels = []
        for level in range(int(top).bit_length() - 1, -1, -1):
            bits = (last >> level) & 1 == 1
            self.levels.append((level, _Bits(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        self.base = self._follow(np.arange(top + 1), np.zeros(top + 1, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.ones_before(at)
            at = np.where((symbol >> level) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``symbol`` and go on as those from low to high."""
        base = self.starts[symbol] - self.base[symbol]
        return base + self._follow(symbol, low), base + self._follow(symbol, high)

    def repeated(self, text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` symbols of ``text`` before each of ``ends`` occur more
        than once in the index; a search ends as soon as one occurrence is left."""
        found = np.zeros(len(ends), bool)
        alive = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.starts[-1])
        for i in range(1, length + 1):
            low, high = self.extend(text[ends[alive] - i], low, high)
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
        found[alive] = True
        return found
