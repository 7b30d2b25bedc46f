"""A compressed FM-index over word sequences, searched for many queries at once.

The index keeps the Burrows-Wheeler transform of all sequences in a wavelet
matrix of packed bits. A backward search step narrows the interval of every
query by one word to the left with one pass over the levels of the matrix.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with the count of ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int32)[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, by doubling the compared length."""
    n = len(text)
    rank, width = text.astype(np.int64), 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[: n - width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(key)
        changes = np.diff(key[order]) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        if changes.all() or width >= n:
            return order
        width *= 2


class FMIndex:
    """Index of ``sequences``: word codes from 1 on, joined, with ``weights`` per sequence.

    ``lengths`` gives the words of each sequence. An interval's weight is the
    number of places where its pattern stands, each place counted as often as
    its sequence's weight says.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, weights: np.ndarray):
        count, size = len(lengths), len(codes) + len(lengths)
        stops = np.cumsum(lengths + 1) - 1
        word = np.ones(size, bool)
        word[stops] = False
        text = np.zeros(size, np.int64)
        text[word] = codes
        ordered = text + (count - 1)
        ordered[stops] = np.arange(count)  # every end is its own symbol, so no match runs on into the next sequence
        order = suffix_order(ordered)
        self.size = size
        self.weight = np.concatenate([[0], np.cumsum(np.repeat(weights, lengths + 1)[order])])
        last = text[order - 1]
        top = int(codes.max()) if len(codes) else 0
        self.levels = max(1, top.bit_length())
        counts = np.bincount(text, minlength=top + 1)
        before = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.matrix, self.zeros = [], []
        for level in range(self.levels - 1, -1, -1):
            bits = (last >> level) & 1
            self.matrix.append(BitVector(bits))
            self.zeros.append(int(len(bits) - bits.sum()))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        first = np.full(top + 1, 0)
        at = np.flatnonzero(np.concatenate([[True], np.diff(last) != 0]))
        first[last[at]] = at
        self.base = before - first

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more word on their left."""
        at = np.concatenate([low, high])
        both = np.concatenate([codes, codes])
        for k, level in enumerate(range(self.levels - 1, -1, -1)):
            ones = self.matrix[k].ones(at)
            at = np.where((both >> level) & 1, self.zeros[k] + ones, at - ones)
        at = at + self.base[both]
        return at[: len(low)], at[len(low):]

    def repeated_runs(self, codes: np.ndarray, offsets: np.ndarray, needed: np.ndarray,
                      window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, begin, end) of word runs whose every ``window`` words stand ``needed`` times or more.

        Query q holds codes[offsets[q]:offsets[q + 1]]; code 0 is a word that
        the index lacks. For each right end the search goes left as far as the
        pattern stays frequent, which is the matching statistic of that end.
        Where it stops, ever longer patterns from the stopping word find how
        far the next right end can move.
        """
        query = np.arange(len(offsets) - 1)
        begin, right = offsets[:-1].copy(), np.diff(offsets)
        long = right >= window
        query, begin, right, needed = query[long], begin[long], right[long], needed[long]
        left, length = right.copy(), np.zeros(len(query), np.int64)
        probe = np.full(len(query), -1)  # the word at which the search stopped, or -1 while it extends
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.size)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(query):
            word = codes[begin + left - 1]
            low, high = self.extend(word, low, high)
            good = (word > 0) & (self.weight[high] - self.weight[low] >= needed)
            left = left - good
            probing = probe >= 0
            reached = probing & good & (left == probe)
            grows = reached & (length < right - probe)
            resumes = reached & ~grows
            stops, shrinks = ~probing & ~good, probing & ~good
            at_start = (left == 0) & good & (~probing | resumes)
            far = (stops | at_start) & (right - left >= window)
            if far.any():
                found.append((query[far], left[far], right[far]))
            # A run that begins at or before the stopping word ends at most a window after it.
            right = np.where(stops, np.minimum(right, left - 1 + window), np.where(shrinks, probe + length - 1, right))
            probe = np.where(stops, left - 1, np.where(shrinks | resumes, -1, probe))
            length = np.where(stops, 1, np.where(grows, np.minimum(2 * length, right - probe), length))
            left = np.where(stops | grows, probe + length, np.where(shrinks, right, left))
            fresh = stops | grows | shrinks
            low, high = np.where(fresh, 0, low), np.where(fresh, self.size, high)
            going = ~at_start & (right >= window)
            if not going.all():
                query, begin, right, left, probe, length, low, high, needed = (
                    x[going] for x in (query, begin, right, left, probe, length, low, high, needed))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))
