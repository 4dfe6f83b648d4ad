"""An FM-index over a sequence of small integers, queried for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length each round."""
    n, step = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (later.max() + 1) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletTree:
    """Ranks of symbols in a sequence: one bit vector a level, zeros before ones."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, np.append(0, np.cumsum(bits)), len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs ahead of the position ``before``."""
        start = np.zeros(len(before), np.int64)
        for shift, ones, zeros in self.levels:
            high = (symbol >> shift & 1).astype(bool)
            before = np.where(high, zeros + ones[before], before - ones[before])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return before - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the positions ``at``."""
        found = np.zeros(len(at), np.int64)
        for shift, ones, zeros in self.levels:
            high = ones[at + 1] > ones[at]
            found |= high.astype(np.int64) << shift
            at = np.where(high, zeros + ones[at], at - ones[at])
        return found


class FMIndex:
    """Counts and locates phrases in ``symbols`` (integers from 1; 0 marks the end)."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text)
        self.tree = WaveletTree(text[order - 1])
        self.before = np.append(0, np.cumsum(np.bincount(text)))
        sampled = order % sample == 0
        self.sampled, self.samples = np.append(0, np.cumsum(sampled)), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index ranges ``(first, end)`` of the suffixes that start with each row of ``phrases``."""
        first = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), self.before[-1])
        live = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            symbol = symbol[live]
            inside = symbol < len(self.before) - 1
            live, symbol = live[inside], symbol[inside]
            first[live] = self.before[symbol] + self.tree.rank(symbol, first[live])
            end[live] = self.before[symbol] + self.tree.rank(symbol, end[live])
            live = live[end[live] > first[live]]
        gone = np.ones(len(phrases), bool)
        gone[live] = False
        end[gone] = first[gone]
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: steps back through the text to the nearest sampled position."""
        position, at, steps, left = np.empty(len(rows), np.int64), rows.copy(), 0, np.arange(len(rows))
        while len(left):
            known = self.sampled[at + 1] > self.sampled[at]
            position[left[known]] = self.samples[self.sampled[at[known]]] + steps
            left, at = left[~known], at[~known]
            symbol = self.tree.symbol(at)
            at = self.before[symbol] + self.tree.rank(symbol, at)
            steps += 1
        return position
