"""FM-index over the words of many passages, searched for all of them at once.

The passages' suffixes are sorted, and the words in front of them are kept in a wavelet matrix: one packed
row of bits for each binary digit of a word's number. Counting a word up to some place takes one popcount
per row, and with it a match grows by one word to the left.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. Each 0 ends a passage, and equal passages sort by their place."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
    span, n = 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[:-span] = rank[span:] + 1
        pair = rank * (rank.max() + 2) + after
        order = np.argsort(pair, kind="stable")
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(np.diff(pair[order]) != 0)
        if rank[order[-1]] == n - 1:
            return order
        span *= 2


class WaveletMatrix:
    """Bit rows of an array of numbers; ``descend`` follows a number from a place in the array to its sorted place."""

    def __init__(self, numbers: np.ndarray):
        self.rows = []
        for digit in reversed(range(max(1, int(numbers.max()).bit_length()))):
            ones = (numbers >> digit & 1).astype(bool)
            bits = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.rows.append((digit, bits, before, len(ones) - int(before[-1])))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def descend(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        for digit, bits, before, zeros in self.rows:
            word = place >> 6
            ones = before[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
            place = np.where(number >> digit & 1, zeros + ones, place - ones)
        return place


class PassageIndex:
    """Passages of several documents, as word numbers from 1 with a 0 behind each passage.

    ``owners`` names the document of each position.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray):
        self.symbols, self.owners = symbols, owners
        order = sorted_suffixes(symbols)
        self.front = WaveletMatrix(symbols[order - 1])
        # A word's occurrences end up side by side at the bottom of the matrix, and start here among the suffixes.
        every = np.arange(int(symbols.max()) + 1)
        self.shift = np.searchsorted(symbols[order], every) - self.front.descend(every, np.zeros(len(every), np.int64))
        # Least owner in every range of 1, 2, 4, ... sorted suffixes.
        self.least = [owners[order]]
        while 2 << (len(self.least) - 1) <= len(order):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level, out = np.frexp((high - low).astype(float))[1] - 1, np.empty(len(low), self.owners.dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out

    def match_starts(self, ends: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """How far left from each end the words still occur in a document before their own, down to a floor."""
        at, active = ends.copy(), np.flatnonzero(ends > floors)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.symbols))
        while len(active):
            word = self.symbols[at[active] - 1]
            a, b = (self.shift[word] + self.front.descend(word, x[active]) for x in (low, high))
            found = np.flatnonzero(a < b)
            found = found[self._least_owner(a[found], b[found]) < self.owners[ends[active[found]] - 1]]
            active = active[found]
            low[active], high[active] = a[found], b[found]
            at[active] -= 1
            active = active[at[active] > floors[active]]
        return at

    def repeated_windows(self, first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
        """For each position, whether the ``size`` words from it on occur in a document before their own.

        ``first`` and ``last`` bound ranges of window starts. A search from the end of a range's first window
        skips all windows around the place where it fails. If the window is found, a search from the end of the
        last window settles those it reaches, and what lies between is halved.
        """
        edges = np.zeros(len(self.symbols) + 1, np.int64)
        while len(first):
            start = self.match_starts(first + size, first)
            lost = start > first
            ranges = [(start[lost], last[lost])]
            first, last = first[~lost], last[~lost]
            np.add.at(edges, first, 1)
            np.add.at(edges, first + 1, -1)
            first, last = first[first < last] + 1, last[first < last]
            start = self.match_starts(last + size, first)
            found = start <= last
            np.add.at(edges, start[found], 1)
            np.add.at(edges, last[found] + 1, -1)
            last = np.minimum(start, last) - 1
            middle = (first + last) // 2
            ranges += [(first, middle), (middle + 1, last)]
            first, last = (np.concatenate(x) for x in zip(*ranges, strict=True))
            first, last = first[first <= last], last[first <= last]
        return np.cumsum(edges[:-1]) > 0
