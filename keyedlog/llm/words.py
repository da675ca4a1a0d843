"""Words of many texts at once, as 64-bit hashes computed straight on Arrow's UTF-8 bytes.

Every separator considered here is an ASCII byte, so words can be cut on bytes. Hashing a
word costs a few array operations per byte and makes no Python string, which lets jobs
read whole corpora text by text without a per-word loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Lower-cased letters and digits, and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Anything but ASCII white space.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[32, *range(9, 14)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            inverse = pow(MULTIPLIER, -1, 1 << 64)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, MULTIPLIER, dtype=np.uint64)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, inverse, dtype=np.uint64)], dtype=np.uint64)
        return self.up, self.down


_POWERS = _Powers()
powers = _POWERS.to


@dataclass
class Words:
    """Words of a run of texts: ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    sums: np.ndarray

    def of_bytes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``, the same wherever they stand."""
        _, down = _POWERS.to(len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * down[start])

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, kept: np.ndarray = LETTERS, lower: bool = True) -> Words:
    """Cut each text into runs of ``kept`` bytes and hash them, A-Z in lower case if ``lower``."""
    data, offsets = utf8(column)
    if lower:
        data = _LOWER[data]
    up, down = _POWERS.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kept[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    # A text border parts two words even where no separator stands.
    border = offsets[1:-1]
    border = border[(border > 0) & (border < len(data))]
    joined = border[inside[border] & inside[border + 1]]
    first[joined] = True
    last[joined] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, sums)


def in_chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that a piece holds about ``size`` bytes of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every run of ``length`` words.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    n = np.diff(words.bounds)
    count = np.where(n >= length, n - length + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(words.bounds[:-1], count)
    hashes = np.zeros(len(owner), dtype=np.uint64)
    limit = np.repeat(words.bounds[1:], count)
    for k in range(length):
        there = at + k < limit
        word = words.hashes[np.minimum(at + k, max(0, len(words.hashes) - 1))] if len(words.hashes) else hashes
        hashes = np.where(there, mix(hashes + word + np.uint64(k + 1)), hashes)
    return hashes, owner
