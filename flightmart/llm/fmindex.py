"""A compressed full-text index over sequences of word codes, searched backwards."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of symbols as one packed bit vector per bit of the symbols, with counts of ones per word."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = ((symbols >> bit) & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, dtype=bool)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self._levels.append((bit, words, before.astype(np.int32), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self._first = self._descend(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self._levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        return self._descend(symbol, at) - self._first[symbol]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ordered by their first ``depth`` symbols at least, then by position."""
    n, known = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while known < depth:
        following = np.zeros(n, dtype=np.int64)
        following[: max(n - known, 0)] = rank[known:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        known *= 2
    return np.argsort(rank * n + np.arange(n))


class FMIndex:
    """Finds where stretches of symbols occur in ``text``, of which 0 separates parts of up to ``longest`` symbols."""

    def __init__(self, text: np.ndarray, longest: int):
        self.text = text.astype(np.int64)
        self.suffixes = suffix_array(self.text, longest + 1)
        n_symbols = int(self.text.max(initial=0)) + 1
        self._wavelet = WaveletMatrix(self.text[self.suffixes - 1], n_symbols)
        self._starts = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=n_symbols))])

    def repeated(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the stretches ``text[start : start + length]`` occur more than once.

        Each is searched backwards from its last symbol, until all of it has
        matched or it occurs nowhere else. Returns their places in ``starts`` and
        the interval of suffixes that begin with them.
        """
        which = np.arange(len(starts))
        last = self.text[starts + length - 1]
        low, high = self._starts[last], self._starts[last + 1]
        for step in range(2, length + 1):
            open_ = high - low > 1
            which, low, high = which[open_], low[open_], high[open_]
            symbol = self.text[starts[which] + length - step]
            low = self._starts[symbol] + self._wavelet.rank(symbol, low)
            high = self._starts[symbol] + self._wavelet.rank(symbol, high)
        found = high - low > 1
        return which[found], low[found], high[found]
