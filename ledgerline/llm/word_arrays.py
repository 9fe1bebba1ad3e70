"""Words and shingles of many texts at once, as numpy arrays of 64-bit hashes.

A word's hash is a polynomial over its bytes. Running sums over a slice of the text buffer give the
hashes of all words in it without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_OF_BYTE = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of strings and the offset of each row in them. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def row_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows in runs that hold about ``SLICE_BYTES`` in ``column``; a longer value stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(row, end - row)
            row = end


class WordHasher:
    """Hashes of the words of texts, in lower case for A to Z; words are parted by ASCII white space."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def slices(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of the rows: the first row, the hashes of all words, and where each row's words
        start in them, with the end of the last."""
        data, offsets = text_buffer(column)
        row = 0
        while row < len(offsets) - 1:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
            yield row, *self._words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            row = end

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n > len(self._up):
            self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        within = np.zeros(n + 2, bool)
        within[1:-1] = ~_WHITE_SPACE[data]
        opens = np.zeros(n + 1, bool)
        opens[offsets] = True
        first = np.flatnonzero(within[1:-1] & (~within[:-2] | opens[:n]))
        last = np.flatnonzero(within[1:-1] & (~within[2:] | opens[1:]))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_OF_BYTE[data] * self._up[:n], out=sums[1:])
        hashes = mix((sums[last + 1] - sums[first]) * self._down[first] + (last - first).astype(np.uint64))
        return hashes, np.searchsorted(first, offsets)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words of one text; with fewer words, of the whole text as one run."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = mix(out + words[k : len(words) - n + 1 + k])
    return out
