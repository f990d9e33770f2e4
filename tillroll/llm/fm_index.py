"""An FM-index over a sequence of words.

The sequence is stored as the word before each suffix, suffixes in order (the
Burrows-Wheeler transform), in a wavelet matrix that tells how often a word
occurs up to a place.  A phrase is found from its last word to its first; each
word narrows the run of suffixes that begin with what was read.  Where they
lie in the sequence is kept for every ``SAMPLED`` th position only, and reached
from the others by stepping back word by word.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of the suffixes in ascending order.

    The sequence must end with 0.  Zeros end a suffix: each is a symbol of its
    own, ordered by place.
    """
    zeros = symbols == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, symbols + zeros.sum()).astype(np.int64)
    step, n = 0, len(symbols)
    while True:
        key = rank
        if step:
            key = rank * (n + 1)
            key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = new
        if rank[order[-1]] == n - 1:
            return order
        step = 2 * step or 1


class FMIndex:
    """``symbols`` are words from 1 up; 0 separates passages and stands last."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels, rest = [], self.before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)))
            rest = np.concatenate([rest[~ones], rest[ones]])
        known = (order % SAMPLED == 0) | (self.before == 0)
        self.known, self.place = known, order[known]
        self.nth = np.cumsum(known) - 1

    def _step(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The suffixes before this one that begin with the word, from the
        first of all: where suffix ``at`` goes when the word is put before it."""
        base = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = words >> bit & 1 == 1
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
            base = np.where(one, zeros[-1] + base - zeros[base], zeros[base])
        return self.first[words] + at - base

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one suffix that begin with each phrase.

        A phrase is a row of words, filled up with zeros on the left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before))
        for words in phrases.T[::-1]:
            go = np.flatnonzero((words > 0) & (low < high) & (words < len(self.first) - 1))
            high[(words >= len(self.first) - 1)] = 0
            low[go], high[go] = self._step(words[go], low[go]), self._step(words[go], high[go])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of these suffixes in the sequence."""
        at, out, back = suffixes.copy(), np.empty(len(suffixes), np.int64), 0
        open_ = np.arange(len(at))
        while len(open_):
            known = self.known[at[open_]]
            found = open_[known]
            out[found] = self.place[self.nth[at[found]]] + back
            open_ = open_[~known]
            at[open_] = self._step(self.before[at[open_]], at[open_])
            back += 1
        return out
