"""An FM-index over sequences of small integers: count and locate many phrases at once.

The sequences are stored as the last column of their sorted suffixes (the
Burrows-Wheeler transform) in a wavelet tree, one bit per level and symbol.
A phrase is searched backwards, one rank query per symbol, and an occurrence's
position is found by stepping back to the nearest sampled one.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class WaveletTree:
    """Symbols below ``2**levels``, with rank and backward steps in ``levels`` lookups.

    Every level sorts the symbols stably by one more bit and keeps that bit's
    running count (the levelwise form, also called a wavelet matrix).
    """

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.ones, self.zeros = [], []
        self.levels = max(1, int(largest).bit_length())
        for level in range(self.levels - 1, -1, -1):
            bit = (symbols >> level) & 1
            ones = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        every = np.arange(largest + 1)
        self.start = np.zeros(largest + 1, dtype=np.int64)
        self.start = self.rank(every, np.zeros_like(every))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its ``end``."""
        for i in range(self.levels):
            ones = self.ones[i][end]
            up = (symbol >> (self.levels - 1 - i)) & 1 == 1
            end = np.where(up, self.zeros[i] + ones, end - ones)
        return end - self.start[symbol]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it stands before that place."""
        symbol = np.zeros(len(at), dtype=np.int64)
        for i in range(self.levels):
            ones = self.ones[i][at]
            up = self.ones[i][at + 1] > ones
            at = np.where(up, self.zeros[i] + ones, at - ones)
            symbol = symbol * 2 + up
        return symbol, at - self.start[symbol]


class FMIndex:
    """Index of a sequence in which 0 separates stretches and ends the last one."""

    def __init__(self, sequence: np.ndarray, largest: int) -> None:
        self.order = sort_suffixes(sequence)
        before = np.where(self.order > 0, sequence[self.order - 1], 0)
        self.tree = WaveletTree(before, largest)
        self.below = np.zeros(largest + 2, dtype=np.int64)
        np.cumsum(np.bincount(sequence, minlength=largest + 1), out=self.below[1:])
        sampled = (self.order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled = np.append(0, np.cumsum(sampled))
        self.positions = self.order[sampled]
        del self.order

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the sorted suffixes that start with each phrase (a row of symbols)."""
        first = np.zeros(len(phrases), dtype=np.int64)
        end = np.full(len(phrases), self.below[-1])
        for symbol in phrases.T[::-1]:
            first = self.below[symbol] + self.tree.rank(symbol, first)
            end = self.below[symbol] + self.tree.rank(symbol, end)
        return first, np.maximum(first, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in these rows."""
        out = np.empty(len(rows), dtype=np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            known = self.sampled[rows + 1] > self.sampled[rows]
            out[waiting[known]] = self.positions[self.sampled[rows[known]]] + steps
            waiting, rows = waiting[~known], rows[~known]
            symbol, rank = self.tree.read(rows)
            rows, steps = self.below[symbol] + rank, steps + 1
        return out


def sort_suffixes(sequence: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, each read up to its separator; equal ones by position.

    Doubles the compared length until all suffixes differ. Separators count
    as different symbols in the order of their positions, so that takes as
    many rounds as the longest stretch has binary digits.
    """
    n = len(sequence)
    ends = np.flatnonzero(sequence == 0)
    rank = sequence + len(ends)
    rank[ends] = np.arange(len(ends))
    reach = 1
    while True:
        behind = np.zeros(n, dtype=np.int64)
        behind[: n - reach] = rank[reach:] + 1 if reach < n else 0
        key = rank * (int(rank.max(initial=0)) + int(behind.max(initial=0)) + 2) + behind
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))[:n]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        reach *= 2
        if not n or new[-1] == n - 1 or reach >= 2 * n:
            return order
