"""Hashes of words, word shingles and byte slices, many texts at a time.

Texts arrive as Arrow columns.  Their bytes are handled as one numpy array
per chunk of texts, so no Python code runs per word.  All hashes depend on
content alone: they are equal in every task, process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = (1 << 64) - 1

#: A random 64-bit value for each byte, from a fixed seed.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and each byte's value in lower case."""
    codes = np.arange(256)
    upper = (codes >= 65) & (codes <= 90)
    lower = (codes >= 97) & (codes <= 122)
    digit = (codes >= 48) & (codes <= 57)
    return upper | lower | digit | (codes >= 128), _BYTE_VALUES[np.where(upper, codes + 32, codes)]


_IN_WORD, _FOLDED_VALUES = _byte_tables()
#: Bytes of a usual chunk of texts.
CHUNK_BYTES = 1 << 20


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(n + 1, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, out=table))
    return tables[0], tables[1]


@cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers for chunks of the usual size: 16 MB that a worker keeps."""
    return _powers(CHUNK_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each slice data[start:end]; equal slices have equal hashes."""
    powers, inverse = _usual_powers() if len(data) <= CHUNK_BYTES else _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # an empty table has no chunk to combine
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``chunk_bytes`` as (first row, bytes, offsets).

    A text longer than that is a chunk of its own, never cut.
    """
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = min(rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends, bounds) of the words of a chunk.

    A word is a maximal run of ASCII letters, digits and non-ASCII bytes;
    ASCII letters count in lower case.  Text i has words bounds[i]:bounds[i+1].
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edge = offsets[1:-1]
    joined = edge[inside[edge] & inside[edge + 1]]  # two texts meet within a run
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return slice_hashes(data, starts, ends, _FOLDED_VALUES), starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the runs of ``size`` words within each text.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(bounds)
    rolled = np.zeros(len(words), np.uint64)
    short = np.repeat(counts < size, counts)
    within = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - within
    for k in range(size):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        ahead = np.zeros(len(words), np.uint64)
        ahead[:len(words) - k] = words[k:]
        rolled += np.where(left > k, ahead * factor, np.uint64(0))
    kept = np.where(short, within == 0, left >= size)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(rolled[kept]), np.concatenate([[0], np.cumsum(sizes)])
