"""Vectorized NumPy operations on ragged arrays and byte strings, avoiding per-word loops.

A ragged array is a flat values array plus row offsets: row i is values[offsets[i]:offsets[i+1]].
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the True values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and row offsets of the maximal runs of True within each row."""
    padded = np.concatenate(([False], mask, [False]))
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    ends = np.flatnonzero(is_boundary & before)
    return starts, ends, np.searchsorted(starts, offsets)


def distinct_by_row(
    row_ids: np.ndarray, codes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct codes and the row offsets. Codes must be below 2**32."""
    pairs = np.sort(row_ids << 32 | codes)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(n_rows + 1) << 32)


def factorize_windows(
    symbols: np.ndarray,
    starts: np.ndarray,
    length: int,
    group_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Assign zero-based codes that match only for equal windows of `symbols` in the same group."""
    codes = np.zeros(len(starts), np.int64) if group_ids is None else group_ids
    for i in range(length):
        keys = pa.array(codes << 32 | symbols[starts + i])
        codes = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. An oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 step."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table marking the byte values that match the single-byte regex `pattern`."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")

# UTF-8 continuation bytes (all bytes of a character after the first).
CONTINUATION = byte_class(rb"[\x80-\xBF]")


@dataclass(frozen=True)
class TextArray:
    """Texts stored as a ragged array of UTF-8 bytes, with row offsets in `bounds`."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextArray:
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower_ascii(self) -> TextArray:
        return TextArray(self.raw.lower(), self.bounds)

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table."""
        return count_by_row(self.flags(byte_table), self.bounds)

    def words(self, byte_table: bytes = NOT_SPACE) -> WordArray:
        """Split each text into words: maximal runs of bytes that match a `byte_class` table."""
        return WordArray(self.raw, *find_runs(self.flags(byte_table), self.bounds))


@dataclass(frozen=True)
class WordArray:
    """A ragged array of each text's words, stored as byte ranges into `raw`."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        offsets = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel())
        )
        return (
            TextArray(self.raw, offsets).to_arrow().take(np.arange(1, len(offsets), 2))
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the codes and the vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Hash each word by summing its 8-byte chunks, each mixed with the remaining length."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        offsets = sizes_to_offsets(n_chunks)
        pos = np.repeat(self.starts - 8 * offsets[:-1], n_chunks) + np.arange(
            0, 8 * offsets[-1], 8
        )
        remaining = np.repeat(self.ends, n_chunks) - pos
        windows = np.ndarray(
            len(self.raw) + 1, "<i8", self.raw + bytes(8), strides=(1,)
        )
        chunks = windows[pos] << 8 * np.maximum(8 - remaining, 0)
        return np.diff(
            sizes_to_offsets(splitmix64(splitmix64(chunks) + remaining))[offsets]
        )
