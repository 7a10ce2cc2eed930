"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as UTF-8 bytes in slices of about a megabyte, so memory
follows the slice size or the longest single text, never the Arrow batch.
Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Word characters as byte tables. UTF-8 continuation and lead bytes are 0x80
# and above, so classes that only name ASCII characters work on bytes.
SPACED = np.ones(256, bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_random = np.random.default_rng(20240501)
EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]  # A-Z hash like a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse for positions 0..n-1."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    tables = []
    for step in (_STEP, _STEP_INVERSE):
        t = np.full(n, step, np.uint64)
        t[0] = 1
        tables.append(np.multiply.accumulate(t))
    if n <= 4 * SLICE_BYTES:
        _powers = tuple(tables)
    return tuple(tables)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of bytes; ``values`` is EXACT, or FOLDED to ignore the case of A-Z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Slice:
    """Texts ``first`` to ``first + count`` of a batch with their word positions.

    ``starts`` and ``ends`` are byte positions of all words in ``data``;
    text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        """64-bit hash of each word with A-Z lower-cased."""
        return hash_runs(self.data, self.starts, self.ends, FOLDED)

    def gram_hashes(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the k words from each word on, and whether they lie in one text."""
        n = len(hashes)
        grams = np.zeros(n, np.uint64)
        for j in range(k):
            grams[:max(n - j, 0)] += hashes[j:] * np.uint64(2 * j * 0x632BE59BD9B4E019 + 1 & 2**64 - 1)
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return mix(grams), np.arange(n) + k <= last


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and int64 offsets of a string or binary Arrow array, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows holding about ``limit`` bytes together."""
    data, offsets = text_buffers(column)
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_slices(column: pa.Array, letters: np.ndarray = SPACED) -> Iterator[Slice]:
    """Split the texts of a column into words of the byte class ``letters``."""
    for first, data, offsets in byte_slices(column):
        inside = letters[data]
        edge = np.zeros(len(data) + 1, bool)  # a text begins here, so a word cannot go on
        edge[offsets] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        yield Slice(first, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[start:start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]
