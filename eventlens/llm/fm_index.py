"""A compressed full-text index of word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of any symbol in any prefix of a sequence, in one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, "<u8")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1].astype(np.int32)
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, words, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.base = self._follow(np.zeros(alphabet, np.int64), np.arange(alphabet))

    def _follow(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            cell = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[cell] + np.bitwise_count(words[cell] & below)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` symbols equal ``symbol``."""
        return self._follow(end, symbol) - self.base[symbol]


class FMIndex:
    """An index of weighted texts for patterns of up to ``length`` words.

    Suffixes are ordered by their first ``length`` words only, which is enough
    for patterns no longer than that.
    """

    def __init__(self, flat: np.ndarray, counts: np.ndarray, weights: np.ndarray, length: int):
        """``flat`` holds the texts' words one after the other, ``counts`` of each."""
        self.length = length
        _, symbols = np.unique(flat, return_inverse=True)
        ends = np.cumsum(counts)
        # Each text ends with the symbol 0.
        joined = np.insert(symbols + 1, ends, 0)
        self.texts, self.ends = joined, ends + np.arange(len(counts))
        n, alphabet = len(joined), int(joined.max(initial=0)) + 1

        rank, done = joined, 1
        shorter = joined if length == 2 else None
        while done < length:
            step = min(done, length - done)
            if done + step == length:
                shorter = self._pairs(rank, length - 1 - done) if length - 1 > done else rank
            _, rank = np.unique(self._pairs(rank, step), return_inverse=True)
            done += step
        order = np.argsort(rank, kind="stable")
        counted = np.bincount(joined, minlength=alphabet)
        self.smaller = np.cumsum(counted) - counted
        self.last_words = WaveletMatrix(joined[order - 1], alphabet)
        self.weight = np.concatenate([[0], np.cumsum(np.repeat(weights, counts + 1)[order])])
        # Where the rows that share their first length - 1 words begin and end.
        begins = np.ones(n, bool)
        begins[1:] = shorter[order[1:]] != shorter[order[:-1]]
        group = np.cumsum(begins) - 1
        edges = np.append(np.flatnonzero(begins), n)
        self.group_begin, self.group_end = edges[group], edges[group + 1]

    @staticmethod
    def _pairs(rank: np.ndarray, step: int) -> np.ndarray:
        following = np.concatenate([rank[step:], np.zeros(step, rank.dtype)]).astype(np.int64)
        return rank.astype(np.int64) * (int(rank.max(initial=0)) + 1) + following

    def occurrences(self) -> np.ndarray:
        """Stream the texts through the index, from their last words to their first.

        For each word (and end mark), the summed weight of all places where the
        ``length`` words from it occur; 0 where a text has fewer left.
        """
        found = np.zeros(len(self.texts), np.int64)
        begins = np.concatenate([[0], self.ends[:-1] + 1])
        at, size = self.ends - 1, self.ends - begins
        order = np.argsort(-size, kind="stable")
        at, size = at[order], size[order]
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.texts))
        for step in range(int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -step))
            low, high = low[:live], high[:live]
            if step >= self.length:
                # Forget the last word of the match before taking one more in front.
                low, high = self.group_begin[low], self.group_end[high - 1]
            place = at[:live] - step
            symbol = self.texts[place]
            low = self.smaller[symbol] + self.last_words.rank(symbol, low)
            high = self.smaller[symbol] + self.last_words.rank(symbol, high)
            if step >= self.length - 1:
                found[place] = self.weight[high] - self.weight[low]
        return found
