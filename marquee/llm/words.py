"""Words of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of bytes other than the blank and the control characters
``\\t \\n \\v \\f \\r``.  Texts are handled in chunks of about a megabyte, so a
Python worker's memory follows the longest text, not the Arrow batch.  Word
and window hashes have 64 bits; two different ones are equal with a chance
of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about CHUNK_BYTES of text each."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.binary()).fill_null(b"")
        ends = np.cumsum(np.asarray(pa.compute.binary_length(lengths), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """Byte spans of all words of a text column; ``row`` tells each word's text.

    ``table`` replaces each byte before words are told apart; ``raw`` keeps the bytes as they were.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, table: np.ndarray | None = None):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
                     if data is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8))
        self.bounds = bounds - bounds[0]
        self.raw = self.data
        if lower or table is not None:
            self.data = (_LOWER if table is None else table)[self.data]
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = _IS_WORD[self.data]
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.bounds] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.first = np.searchsorted(self.start, self.bounds)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)
        self._sums = None

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per byte span, the same for equal bytes anywhere."""
        power, inverse = _powers_to(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * power[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a shorter text is one shingle, an empty one has none."""
    hashes = words.hashes()
    windows = window_hashes(hashes, size)
    for first, count in zip(words.first, words.count):
        if count >= size:
            found = np.sort(windows[first:first + count - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif count:
            yield window_hashes(hashes[first:first + count], int(count))
        else:
            yield np.zeros(0, np.uint64)
