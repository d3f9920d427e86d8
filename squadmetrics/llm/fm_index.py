"""A compressed full-text index over integer words, searched for many patterns at once.

``FMIndex`` keeps the Burrows-Wheeler transform of some runs of words in a
wavelet tree of packed bits. Backward search extends a match by one word to the
left; arrays that name each suffix's neighbours with the same beginning take
the last word away again. Together they give matching statistics up to a
fixed length in one pass over a run, for all runs side by side.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """How often a symbol occurs before a position, for arrays of symbols and positions.

    The levels of the tree lie one after the other, most significant bit first,
    each with all its zeros moved in front of its ones for the next one.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1
            packed = np.packbits(ones.astype(bool), bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((bit, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.origin = self._follow(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            place = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[place] + np.bitwise_count(words[place] & below)
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbols, at) - self.origin[symbols]


class FMIndex:
    """An index of ``runs``: words numbered from 1, run i from ``first[i]`` to ``first[i + 1]``.

    ``length`` (2 or more) is the match length that ``first_places`` looks for.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray, length: int):
        n_runs = len(first) - 1
        self.length, self.words, self.first = length, words, first
        # A separator with a number of its own ends every run, so no two suffixes are equal.
        shift = np.repeat(np.arange(n_runs), np.diff(first))
        self.begins = first + np.arange(n_runs + 1)
        text = np.zeros(len(words) + n_runs, np.int64)
        text[np.arange(len(words)) + shift] = words
        ends = self.begins[1:] - 1
        ranks = text + n_runs - 1
        ranks[ends] = np.arange(n_runs)
        half = 1 << (length - 1).bit_length() - 1
        order, classes = _suffixes(ranks, half)

        same = {n: _same_beginning(order, classes, half, n) for n in (length - 1, length)}
        starts = np.flatnonzero(~same[length])
        self.earliest = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.append(starts, len(order))))
        starts = np.flatnonzero(~same[length - 1])
        sizes = np.diff(np.append(starts, len(order)))
        self.shorter = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)

        n_symbols = int(words.max(initial=0)) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.tree = WaveletTree(text[order - 1], n_symbols)

    def first_places(self) -> np.ndarray:
        """For every word of the runs, the place in them where the ``length`` words from there on occur first.

        Places count words. It is -1 for words with fewer words behind them in their run.
        """
        found = np.full(len(self.words), -1)
        sizes = np.diff(self.first)
        by_size = np.argsort(-sizes, kind="stable")
        lasts, sizes = self.first[1:][by_size] - 1, sizes[by_size]
        low = np.zeros(len(sizes), np.int64)
        high = np.full(len(sizes), len(self.earliest))
        for step in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -step, "left"))
            at = lasts[:active] - step
            symbols = self.words[at]
            low = self.smaller[symbols] + self.tree.rank(symbols, low[:active])
            high = self.smaller[symbols] + self.tree.rank(symbols, high[:active])
            if step >= self.length - 1:
                found[at] = self.earliest[low]
                low, high = self.shorter[0][low], self.shorter[1][low]
        placed = found >= 0
        found[placed] -= np.searchsorted(self.begins, found[placed], "right") - 1
        return found


def _suffixes(ranks: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted suffixes of ``ranks``, and numbers that are equal where ``half`` symbols from there on are."""
    n, known, classes = len(ranks), 1, ranks
    while True:
        behind = np.zeros(n, np.int64)
        behind[: max(0, n - known)] = ranks[known:] + 1
        pairs = ranks * (int(behind.max()) + 1) + behind
        order = np.argsort(pairs)
        sorted_pairs = pairs[order]
        new = np.zeros(n, np.int64)
        new[1:] = sorted_pairs[1:] != sorted_pairs[:-1]
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(new)
        known *= 2
        if known == half:
            classes = ranks
        if known >= half and ranks[order[-1]] == n - 1:
            return order, classes


def _same_beginning(order: np.ndarray, classes: np.ndarray, half: int, length: int) -> np.ndarray:
    """Whether each sorted suffix agrees with the one before it in ``length`` symbols, half <= length <= 2 * half."""
    padded = np.append(classes, np.full(length, -1))
    same = np.zeros(len(order), bool)
    later = padded[order + length - half]
    same[1:] = (classes[order[1:]] == classes[order[:-1]]) & (later[1:] == later[:-1])
    return same
