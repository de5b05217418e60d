"""Word and word-window hashes, computed over the bytes of a whole text column.

A text column's UTF-8 bytes are hashed with numpy in pieces of about a
megabyte, without making a Python object for each word. A word's hash is a
polynomial over its bytes modulo 2**64, taken from one running sum, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def byte_table(separators: bytes) -> np.ndarray:
    """A random value per byte; 0 for separators, A-Z valued as a-z."""
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words end at ASCII white space only.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; on short arrays much faster than ``numpy.unique``."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    where = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[where[0] : where[-1]], where - where[0]


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``limit`` bytes: first row, end row, bytes, row offsets."""
    data, where = text_bytes(column)
    first, rows = 0, len(where) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(where, where[first] + limit, "right")) - 1)
        yield first, end, data[where[first] : where[end]], where[first : end + 1] - where[first]
        first = end


def _power(base: int, size: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, PIECE_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * PIECE_BYTES:
            _powers[base] = have
    return have[:size]


def hash_words(data: np.ndarray, rows: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and the first word of every row."""
    values = table[data]
    inside = values != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first, last = rows[rows < len(data)], rows[rows > 0] - 1
    starts[first], ends[last] = inside[first], inside[last]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return span_hashes(values, begin, end), begin, end, np.searchsorted(begin, rows)


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, from the bytes' table values, which it overwrites."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    values *= _power(_BASE, len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return mix((total[end] - total[begin]) * _power(_INVERSE, len(values))[begin])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for i in range(1, size):
        out *= np.uint64(0xC2B2AE3D27D4EB4F)
        out += words[i : i + count]
    return mix(out + np.uint64(size))
