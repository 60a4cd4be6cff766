"""Sorted suffixes of a byte string with their common prefixes, by external induced sorting.

A suffix is *small* if it sorts before its successor and *large* otherwise.
Only the small ones that follow a large one (about a third) are sorted first:
by the substrings between them, and where those are equal by the string of the
substrings' ranks. That string's suffixes are sorted in the same way, level by
level, until one fits in memory with ease. All other suffixes are induced from
them: taking the suffixes in sorted order, the one that starts a byte earlier
falls behind all that its first byte's queue holds already. One upward sweep
yields the large suffixes and one downward sweep the small ones.

The queue keeps (position, common prefix) pairs by first byte. It hands out
the smallest byte's pairs (the largest on the way down) and writes what does
not fit in memory to an anonymous temporary file of the task. A pair's common
prefix is one more than the least of those between the two suffixes that it
and its predecessor were induced from.
"""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

import numpy as np

#: Ranks beyond this are written as two symbols in the next level's string, as a sweep visits every symbol.
MOST_SYMBOLS = 1024


class SpillingQueue:
    """Pairs of arrays by symbol, first in first out; beyond ``budget`` elements they wait on disk."""

    def __init__(self, budget: int = 1 << 24) -> None:
        self.budget, self.held = budget, 0
        self.memory: dict[int, list[np.ndarray]] = defaultdict(list)
        self.disk: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.file = None

    def push(self, symbol: int, positions: np.ndarray, prefixes: np.ndarray) -> None:
        self.memory[symbol].append(np.stack([positions, prefixes]))
        self.held += len(positions)
        if self.held > self.budget:
            self.file = self.file or tempfile.TemporaryFile()
            for key, parts in self.memory.items():
                self.file.seek(0, 2)
                self.disk[key].append((self.file.tell(), sum(p.shape[1] for p in parts)))
                np.concatenate(parts, axis=1).tofile(self.file)
            self.memory.clear()
            self.held = 0

    def pop(self, symbol: int) -> np.ndarray:
        """All pairs of the symbol in order of arrival, as two rows."""
        parts = []
        for offset, count in self.disk.pop(symbol, ()):
            self.file.seek(offset)
            parts.append(np.fromfile(self.file, dtype=np.int64, count=2 * count).reshape(2, count))
        new = self.memory.pop(symbol, [])
        self.held -= sum(p.shape[1] for p in new)
        parts += new
        return np.concatenate(parts, axis=1) if parts else np.empty((2, 0), dtype=np.int64)


class SuffixSorter:
    """Sorts the suffixes of ``text``; prefixes are compared up to ``limit`` bytes and end at ``stop``.

    ``text`` holds bytes plus one; 0 separates pieces and must come last. No
    common prefix reaches over a 0. Strings of up to ``direct`` ranks are
    sorted without another level.
    """

    def __init__(self, text: np.ndarray, limit: int, budget: int = 1 << 24, direct: int = 1 << 20) -> None:
        self.text, self.limit, self.budget, self.direct = text.astype(np.int16), limit, budget, direct
        self.symbols = int(text.max()) + 1
        n = len(text)
        change = np.append(np.flatnonzero(self.text[1:] != self.text[:-1]), n - 1)
        after = change[np.searchsorted(change, np.arange(n))]
        self.small = np.append(self.text, -1)[after + 1] > self.text
        self.seeds = np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at ``a`` and ``b``, compared directly."""
        out, live = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for i in range(self.limit):
            left = self.text[np.minimum(a[live] + i, len(self.text) - 1)]
            live = live[(left == self.text[np.minimum(b[live] + i, len(self.text) - 1)]) & (left > 0)]
            if not len(live):
                break
            out[live] += 1
        return out

    def induce(self, seeds: np.ndarray, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, with the common prefix of each and the one before it."""
        by_symbol = np.searchsorted(self.text[seeds], np.arange(self.symbols + 1))
        large: list[np.ndarray] = []
        sweep = Sweep(self, want_small=False)
        last = len(self.text) - 1
        sweep.queue.push(int(self.text[last]), np.array([last]), np.array([0]))
        for symbol in range(self.symbols):
            own = sweep.bucket(symbol)
            large.append(own)
            a, b = by_symbol[symbol : symbol + 2]
            if b > a:
                pairs = np.stack([seeds[a:b], prefixes[a:b]])
                pairs[1, 0] = self.common(own[0, -1:], pairs[0, :1])[0] if own.shape[1] else 0
                sweep.take(pairs)
        order: list[np.ndarray] = []
        sweep = Sweep(self, want_small=True)
        for symbol in range(self.symbols - 1, -1, -1):
            high, low = sweep.bucket(symbol), large[symbol]
            edge = self.common(low[0, -1:], high[0, -1:])[0] if high.shape[1] and low.shape[1] else 0
            if low.shape[1]:
                down = np.stack([low[0, ::-1], np.append(edge, low[1, :0:-1])])
                sweep.take(down)
            if high.shape[1]:
                order.append(np.stack([high[0, ::-1], np.append(edge, high[1, :0:-1])]))
            order.append(low)
        found = np.concatenate(order[::-1], axis=1)
        return found[0], found[1]

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the sorted suffixes, and each one's common prefix with the one before."""
        start = self.seeds[np.argsort(self.text[self.seeds], kind="stable")]
        rough, _ = self.induce(start, np.zeros(len(start), dtype=np.int64))
        is_seed = np.zeros(len(self.text), dtype=bool)
        is_seed[self.seeds] = True
        rough = rough[is_seed[rough]]
        rank = np.zeros(len(self.text), dtype=np.int64)
        rank[rough] = np.append(0, np.cumsum(self.differ(rough))) if len(rough) else 0
        order = self.seeds[self.order_of_ranks(rank[self.seeds])]
        prefixes = np.append(0, self.common(order[:-1], order[1:])) if len(order) else np.empty(0, dtype=np.int64)
        return self.induce(order, prefixes)

    def order_of_ranks(self, rank: np.ndarray) -> np.ndarray:
        """Order of the suffixes of the seeds' ranks, by the same sort one level down.

        A string that would hardly get shorter, which needs contrived text, is
        sorted directly.
        """
        count = int(rank.max(initial=-1)) + 1
        if count == len(rank):
            return np.argsort(rank)
        width = 1 if count <= MOST_SYMBOLS else 2
        if len(rank) <= self.direct or width * len(rank) > 0.9 * len(self.text):
            return sort_ranks(rank)
        base = math.isqrt(count) + 1
        symbols = rank if width == 1 else np.stack([rank // base, rank % base], axis=1).ravel()
        order, _ = SuffixSorter(np.append(symbols + 1, 0), 1, self.budget, self.direct).sort()
        return order[(order % width == 0) & (order < len(symbols))] // width

    def differ(self, seeds: np.ndarray) -> np.ndarray:
        """Whether each seed's substring (up to the next seed) differs from the one before it."""
        ends = np.append(self.seeds[1:], len(self.text) - 1)
        size = ends[np.searchsorted(self.seeds, seeds)] - seeds + 1
        a, b = seeds[:-1], seeds[1:]
        out = size[1:] != size[:-1]
        live, i = np.flatnonzero(~out), 0
        while len(live):
            same = self.text[a[live] + i] == self.text[b[live] + i]
            out[live[~same]] = True
            i += 1
            live = live[same & (size[1:][live] > i)]
        return out


class Sweep:
    """One pass over the suffixes in order, which feeds the queue with their predecessors."""

    def __init__(self, sorter: SuffixSorter, want_small: bool) -> None:
        self.sorter, self.want_small = sorter, want_small
        self.queue = SpillingQueue(sorter.budget)
        self.least = np.zeros(sorter.symbols, dtype=np.int64)

    def bucket(self, symbol: int) -> np.ndarray:
        """Everything induced for the symbol; a run of it induces more of the same."""
        found = []
        while (pairs := self.queue.pop(symbol)).shape[1]:
            if not found:
                pairs[1, 0] = 0
            found.append(pairs)
            self.take(pairs)
        return np.concatenate(found, axis=1) if found else pairs

    def take(self, pairs: np.ndarray) -> None:
        """Queue the predecessors of the next suffixes, with the common prefixes they inherit."""
        sorter, (position, prefix) = self.sorter, pairs
        source = np.flatnonzero((position > 0) & (sorter.small[position - 1] == self.want_small))
        symbol = sorter.text[position[source] - 1]
        order = np.argsort(symbol, kind="stable")
        source, symbol = source[order], symbol[order]
        self_least = np.minimum(self.least, prefix.min())
        if len(source):
            first = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1]))
            begin = np.append(0, source[:-1] + 1)
            begin[first] = 0
            padded = np.append(prefix, sorter.limit)
            shared = np.minimum.reduceat(padded, np.stack([begin, source + 1], axis=1).ravel())[::2]
            shared[first] = np.minimum(shared[first], self.least[symbol[first]])
            shared = np.minimum(shared + 1, sorter.limit)
            shared[symbol == 0] = 0
            ends = np.append(first[1:], len(source))
            for a, b in zip(first, ends, strict=True):
                self.queue.push(int(symbol[a]), position[source[a:b]] - 1, shared[a:b])
            self_least[symbol[first]] = [prefix[source[b - 1] + 1 :].min(initial=sorter.limit) for b in ends]
        self.least = self_least


def sort_ranks(rank: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of ranks in memory, by doubling the compared length until all differ."""
    n, reach = len(rank), 1
    while True:
        behind = np.zeros(n, dtype=np.int64)
        behind[: max(0, n - reach)] = rank[reach:] + 1
        key = rank * (n + 2) + behind
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))[:n]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        reach *= 2
        if not n or new[-1] == n - 1 or reach >= 2 * n:
            return order
