"""Words and word n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays. A slice of some hundred kilobytes is taken at a
time, so the memory of a task depends on the slice size (or on the longest
single text) and never on the partition. A word is a run of bytes other than
ASCII white space; UTF-8 keeps every other character intact, so byte runs and
character runs are the same words. Null texts have no words.

Hashes are 64 bits wide and the same in every process. A word's hash is a
polynomial over random byte values, taken from running sums, so all words of a
slice cost a handful of vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below ``size``."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, 1 << max(18, int(size - 1).bit_length()))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, the same wherever the run stands."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets of the rows in them); one text at least."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset: texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


class Words:
    """Words of some texts: byte starts and ends, hashes, and each text's first word.

    ``blank`` marks the bytes that separate words; ``lower`` reads A-Z as a-z.
    """

    base = _BASE

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, blank: np.ndarray = _BLANK):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        solid = np.zeros(len(data) + 1, bool)
        solid[:-1] = ~blank[data]
        begins, stops = solid.copy(), np.zeros(len(data) + 1, bool)
        begins[1:] &= ~solid[:-1]
        stops[1:] = solid[:-1] & ~solid[1:]
        inner = offsets[1:-1]
        cut = inner[(inner > 0) & (inner < len(data))]
        cut = cut[solid[cut] & solid[cut - 1]]  # two texts that meet without white space
        begins[cut] = True
        stops[cut] = True
        self.bytes = _BYTE[data]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = run_hashes(self.bytes, self.starts, self.ends, _BASE)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; the last n - 1 of the slice are meaningless."""
        at = np.arange(len(self.hashes))
        return run_hashes(self.hashes, at, np.minimum(at + n, len(at)), _BASE)
