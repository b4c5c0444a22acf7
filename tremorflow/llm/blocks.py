"""Whole-array operations on the UTF-8 bytes of many texts at once.

A block holds the joined bytes of several texts and their offsets. ASCII bytes never occur inside a
multi-byte character, so word rules that name ASCII separators can work on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
PAD = 8

# Lower-case letters, digits and bytes of non-ASCII characters stay; A-Z turn to a-z; others are 0.
WORD_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 0
                       for c in range(256)], dtype=np.uint8)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a missing text counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_rows(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text makes a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last
        first = last


def words_of(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = WORD_BYTES):
    """Folded bytes (padded), word starts, word ends and, per text, its first word's index.

    ``table`` maps each byte to its folded form, or to 0 for a separator."""
    folded = np.zeros(len(data) + PAD, np.uint8)
    np.take(table, data, out=folded[:len(data)])
    inside = folded[:len(data)] != 0
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return folded, starts, ends, np.searchsorted(starts, offsets)


MIX = np.uint64(0x9E3779B97F4A7C15)


def span_hashes(folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span, read eight bytes at a time. ``folded`` needs PAD spare bytes."""
    eight = np.ndarray((len(folded) - 7,), dtype="<u8", buffer=folded, strides=(1,))
    out = lengths.astype(np.uint64) * MIX
    left, at, rows = lengths, starts, None
    while len(left):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        part = eight[at] & (~np.uint64(0) >> (np.uint64(64) - keep))
        mixed = ((out if rows is None else out[rows]) ^ part) * MIX
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        if rows is None:
            out = mixed
        else:
            out[rows] = mixed
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        left, at = left[more] - 8, at[more] + 8
    return out
