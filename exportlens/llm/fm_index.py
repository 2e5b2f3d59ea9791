"""FM-index over a sequence of word ids: finds all occurrences of many short phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, for non-negative symbols.

    Several symbols are packed into a first sort key; after that only suffixes that still tie are sorted
    again, each time by twice as many symbols.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    packed, length = symbols.astype(np.int64), 1
    while bits * 2 * length <= 62:
        shifted = np.zeros(n, np.int64)
        shifted[: max(0, n - length)] = packed[length:]
        packed = (packed << (bits * length)) | shifted
        length *= 2
    order = np.argsort(packed, kind="stable")
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    new = np.concatenate([[True], packed[order][1:] != packed[order][:-1]])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        rows = order[tied]
        keys = rank[rows] * (n + 2) + rank[np.minimum(rows + length, n)] + 1
        by = np.argsort(keys, kind="stable")
        order[tied], keys = rows[by], keys[by]
        new[tied] = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        length *= 2


class FMIndex:
    """Backward search and location over `symbols`, whose last entry is 0 and occurs nowhere else.

    The Burrows-Wheeler transform lies in a wavelet matrix: one bit of every symbol a level, with counts of
    ones. Every SAMPLE_EVERY-th text position is stored; others are reached by stepping backwards.
    """

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        self.n = len(symbols)
        self.before = symbols[order - 1]
        counts = np.bincount(symbols)
        self.starts = np.cumsum(counts) - counts
        self.levels = []
        rest = self.before.astype(np.min_scalar_type(len(counts)))
        for level in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (rest & (1 << level)) != 0
            upto = np.zeros(self.n + 1, np.int32)
            np.cumsum(ones, out=upto[1:], dtype=np.int32)
            self.levels.append((level, self.n - int(upto[-1]), upto))
            rest = np.concatenate([rest[~ones], rest[ones]])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each row, where suffixes begin that are the symbol followed by a suffix before that row."""
        first, rows = np.zeros_like(rows), rows.copy()
        for level, zeros, upto in self.levels:
            one = ((symbols >> level) & 1).astype(bool)
            rows = np.where(one, zeros + upto[rows], rows - upto[rows])
            first = np.where(one, zeros + upto[first], first - upto[first])
        return self.starts[symbols] + rows - first

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence. phrases: one in a row, all of one length."""
        known = (phrases < len(self.starts)).all(axis=1)
        which = np.flatnonzero(known)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.n)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[which, column]
            low, high = self.step(symbols, low), self.step(symbols, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            known = self.sampled[rows + 1] > self.sampled[rows]
            positions[left[known]] = self.positions[self.sampled[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            rows = self.step(self.before[rows], rows)
            steps += 1
        return positions
