"""Hashes of words and word sequences, computed on whole Arrow batches.

Texts are read as UTF-8 bytes straight from the Arrow buffers.  A word is a run
of bytes other than ASCII white space.  Its hash, and that of any run of
consecutive words, comes from prefix sums of a polynomial modulo 2**64, so
every window of every length costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds memory;
# one longer text is a slice of its own (about 60 bytes of memory per byte).
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C13  # odd, and 5 modulo 8, so that powers stay far apart
_INVERSE = pow(_BASE, -1, 2 ** 64)
_BYTE = np.random.default_rng(20240607).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = tuple(made)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits evenly over 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that each part holds about ``SLICE_BYTES`` of text."""
    _, offsets = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's offsets; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a column of texts.

    ``begin`` and ``end`` are byte positions, ``hash`` the words' hashes and
    ``first[i]:first[i + 1]`` the words of text ``i``.
    """

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        n = len(self.data)
        letter = np.zeros(n + 1, bool)
        np.logical_not(_SPACE[self.data], out=letter[:n])
        edge = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins = letter[:n].copy()
        begins[1:] &= ~letter[:n - 1] if n else True
        begins[edge] = letter[edge]
        ends = letter[:n] & ~letter[1:]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ends[last] = letter[last]
        self.begin, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _power_tables(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * up[:n], out=total[1:])
        self.hash = mix((total[self.end] - total[self.begin]) * down[self.begin])
        self.first = np.searchsorted(self.begin, self.offsets)
        self._sums = None

    def runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the word runs of ``length`` from word ``start``."""
        up, down = _power_tables(len(self.hash) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.hash) + 1, np.uint64)
            np.cumsum(self.hash * up[:len(self.hash)], out=self._sums[1:])
        return mix((self._sums[start + length] - self._sums[start]) * down[start])

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words and each text's offsets in them.

        A text of fewer words, but not none, has one shingle of all its words.
        """
        n = self.counts()
        many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(many)])
        text = np.repeat(np.arange(len(n)), many)
        start = self.first[:-1][text] + np.arange(first[-1]) - first[:-1][text]
        return self.runs(start, np.minimum(n, size)[text]), first


def word_counts(column: pa.Array) -> np.ndarray:
    """Words in each text, without hashing them."""
    data, offsets = text_bytes(column)
    letter = ~_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edge = offsets[:-1][np.diff(offsets) > 0]
    begins[edge] = letter[edge]
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(begins, out=before[1:])
    return before[offsets[1:]] - before[offsets[:-1]]
