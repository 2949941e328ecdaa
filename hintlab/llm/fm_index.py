"""An FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

#: One text position in so many keeps its place; the others walk to the next that does.
SAMPLE = 8


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    step, n = 1, len(sequence)
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], (key[1:] != key[:-1]).cumsum()))
        if n < 2 or rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletRanks:
    """Counts how often a symbol occurs before a position, one bit of it per level."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = (symbols >> bit & 1).astype(bool)
            ones = np.concatenate(([0], one.cumsum())).astype(np.int32)
            self.levels.append((bit, ones, len(one) - int(ones[-1])))
            symbols = np.concatenate((symbols[~one], symbols[one]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            position = np.where(one, zeros + ones[position], position - ones[position])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return position - start


class FMIndex:
    """Finds phrases in a sequence of numbers from 1 up; 0 is added as its end."""

    def __init__(self, sequence: np.ndarray) -> None:
        sequence = np.append(sequence, 0).astype(np.int64)
        order = suffix_order(sequence)
        self.before = sequence[order - 1]
        self.size = int(sequence.max()) + 1
        self.smaller = np.concatenate(([0], np.bincount(sequence, minlength=self.size).cumsum()))
        self.ranks = WaveletRanks(self.before, max(self.size - 1, 1).bit_length())
        sampled = order % SAMPLE == 0
        self.sampled, self.nth, self.places = sampled, sampled.cumsum() - 1, order[sampled]

    def step(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, position)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that begin with each row of ``phrases``.

        A row is read from its last column backwards; -1 on the left pads short phrases.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for symbol in phrases.T[::-1]:
            use = np.flatnonzero((symbol >= 0) & (low < high))
            known = symbol[use] < self.size
            high[use[~known]] = low[use[~known]]
            use = use[known]
            low[use], high[use] = self.step(symbol[use], low[use]), self.step(symbol[use], high[use])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the next sampled one."""
        at, walked = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[at])):
            at[open_] = self.step(self.before[at[open_]], at[open_])
            walked[open_] += 1
        return self.places[self.nth[at]] + walked
