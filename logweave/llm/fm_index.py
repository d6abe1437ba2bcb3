"""An FM-index over word numbers: finds many short phrases in a text at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8      # every eighth suffix position is stored


class BitRank:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype("<u8")) & np.uint64(1) == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype("<u8")) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletTree:
    """Counts any symbol before any position, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            ones = (symbols >> shift) & 1 == 1
            self.levels.append((shift, BitRank(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        start = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            one = (symbols >> shift) & 1 == 1
            a, s = bits.rank(at), bits.rank(start)
            at, start = np.where(one, zeros + a, at - a), np.where(one, zeros + s, start - s)
        return at - start

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before."""
        symbols, start = np.zeros_like(at), np.zeros_like(at)
        for _, bits, zeros in self.levels:
            one, a, s = bits[at], bits.rank(at), bits.rank(start)
            at, start = np.where(one, zeros + a, at - a), np.where(one, zeros + s, start - s)
            symbols = 2 * symbols + one
        return symbols, at - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length.

    Symbol 0 separates runs. Separators are ordered by position, so no
    comparison goes on past one.
    """
    gap = symbols == 0
    rank = symbols.astype(np.int64) + int(gap.sum())
    rank[gap] = np.arange(gap.sum())
    step, width = 1, int(rank.max(initial=0)) + len(symbols) + 2
    while True:
        key = rank * width
        key[:len(key) - step] += rank[step:] + 1
        order = np.argsort(key)
        found = key[order]
        new = np.concatenate(([0], np.cumsum(found[1:] != found[:-1])))
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        step *= 2


class FmIndex:
    """Index of a sequence of numbers, where 0 separates runs and must come last."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        previous = symbols[order - 1]       # before the first position stands the last, a separator
        largest = int(symbols.max(initial=0))
        self.size = len(symbols)
        self.tree = WaveletTree(previous, largest)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        sampled = (order % SAMPLE == 0) | (previous == 0)   # run starts too, so no walk crosses a separator
        self.sampled, self.positions = BitRank(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of equally long phrases, one a row: the range of suffixes that begin with each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        high[(phrases >= len(self.first) - 1).any(axis=1)] = 0
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero(low < high)
            word = phrases[live, k]
            low[live] = self.first[word] + self.tree.rank(word, low[live])
            high[live] = self.first[word] + self.tree.rank(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to a stored position and count the steps."""
        found, at, open_ = np.zeros(len(rows), np.int64), rows.copy(), np.arange(len(rows))
        steps = 0
        while len(open_):
            known = self.sampled[at]
            found[open_[known]] = self.positions[self.sampled.rank(at[known])] + steps
            open_, at = open_[~known], at[~known]
            symbol, before = self.tree.read(at)
            at, steps = self.first[symbol] + before, steps + 1
        return found
