"""Columnar text helpers for Arrow batches: words, rolling hashes and per-document sums in numpy.

All functions work on whole batches of documents at once. A batch is cut into slices of about
a megabyte first, so that temporary arrays stay small whatever the batch size; a single longer text
forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20_231)).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    have = _powers[base]
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end]; equal sequences get equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


class Texts:
    """The texts of one slice: bytes, document bounds and, on demand, words and their hashes.

    ``separates`` flags the byte values that stand between words; by default the ASCII spaces.
    """

    def __init__(self, column: pa.Array, separates: np.ndarray = _IS_SPACE):
        column = column.fill_null("")
        wide = pa.types.is_large_string(column.type)
        bounds = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
        bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = column.buffers()[2]
        self.data = (np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]]
                     if data is not None and bounds[-1] > bounds[0] else np.zeros(0, dtype=np.uint8))
        self.bounds = bounds - bounds[0]
        self._separates = separates
        self._words = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def _find_words(self):
        if self._words is None:
            n = len(self.data)
            word = ~self._separates[self.data]
            first = np.zeros(n + 1, dtype=bool)
            first[self.bounds] = True
            begins = word.copy()
            begins[1:] &= ~word[:-1] | first[1:n]
            ends = word.copy()
            ends[:-1] &= ~word[1:] | first[1:n]
            starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            self._words = starts, stops, np.searchsorted(starts, self.bounds)
        return self._words

    @property
    def word_starts(self) -> np.ndarray:
        return self._find_words()[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._find_words()[1]

    @property
    def word_bounds(self) -> np.ndarray:
        """Document i has the words word_bounds[i] .. word_bounds[i + 1] - 1."""
        return self._find_words()[2]

    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def word_hashes(self, lower_ascii: bool = False) -> np.ndarray:
        codes = _BYTE_CODES
        if lower_ascii:
            codes = codes.copy()
            codes[65:91] = codes[97:123]
        return range_hashes(codes[self.data], self.word_starts, self.word_ends)

    def byte_values(self) -> np.ndarray:
        return _BYTE_CODES[self.data]

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each document has."""
        return sums_between(flags, self.bounds)


def sums_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item, the index of the document whose bounds hold it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Flags of the items 0 .. n - 1 that lie in a run of ``length`` items beginning at a start."""
    change = np.zeros(n + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in order, in slices of about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = np.diff(Texts(batch.column(text)).bounds)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(batch):
            before = ends[at] - sizes[at]
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
