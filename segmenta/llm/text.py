"""Vectorised text helpers for Arrow batches: byte buffers, words and shingles as 64-bit hashes.

Tasks see texts as UTF-8 bytes with row offsets, so words of a whole slice of
documents are found and hashed with a few array operations instead of one
Python string at a time. Slices are bounded in bytes; only a single document
longer than the bound makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Mask k keeps the first k bytes of a little-endian 64-bit load.
_FIRST_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; a null row is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32) if buffers[1] else np.zeros(1, np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if len(offsets) == 0:
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about `size` bytes of text each, as (rows, bytes, row offsets)."""
    data, offsets = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, taken in eight bytes at a time over all spans at once."""
    left = ends - starts
    out = left.astype(np.uint64)
    if len(starts) == 0:
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = mix(out * np.uint64(0x9E3779B97F4A7C15) + (loads[starts] & _FIRST_BYTES[np.minimum(left, 8)]))
    rest = np.flatnonzero(left > 8)
    at = 8
    while len(rest):
        part = loads[starts[rest] + at] & _FIRST_BYTES[np.minimum(left[rest] - at, 8)]
        out[rest] = mix(out[rest] * np.uint64(0x9E3779B97F4A7C15) + part)
        at += 8
        rest = rest[left[rest] > at]
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row and the total) of the maximal runs without gap bytes."""
    if len(data) == 0:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_gap[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, rows: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first shingle of each row and the total) of the runs of `width` words in each row.

    `words` are word hashes and `rows` the first word of each row. A row with
    fewer words gives one shingle of its whole sequence; without words, none.
    """
    counts = np.diff(rows)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(made, out=bounds[1:])
    if bounds[-1] == 0:
        return np.zeros(0, np.uint64), bounds
    length = np.minimum(counts, width)
    first = np.arange(bounds[-1]) + np.repeat(rows[:-1] - bounds[:-1], made)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.full(len(first), width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + padded[first + k]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        whole = np.uint64(length[row])
        with np.errstate(over="ignore"):
            for word in words[rows[row]:rows[row + 1]]:
                whole = whole * np.uint64(0x9E3779B97F4A7C15) + word
        out[bounds[row]] = whole
    return mix(out), bounds


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each row's distinct five-word shingles of its lower-cased text, sorted."""
    data = lower_ascii(data)
    starts, ends, rows = word_spans(data, offsets)
    found, bounds = shingles(span_hashes(data, starts, ends), rows)
    return [distinct_sorted(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
