"""SimHash fingerprints and clustering by Hamming distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from relist.llm.components import UnionFind

BITS = 64

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def simhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each row's SimHash as a signed integer: bits set in over half its unsigned hashes."""
    sizes = np.diff(offsets)
    non_empty = sizes > 0
    # Each addition updates eight one-byte counters, so cap chunks at 255 hashes to avoid overflow.
    chunk_starts = np.union1d(offsets[:-1][non_empty], np.arange(0, len(hashes), 255))
    first_chunk = np.searchsorted(chunk_starts, offsets[:-1][non_empty])
    result = np.zeros((len(sizes), 8), np.uint8)
    for bit in range(8):
        counts = np.add.reduceat(
            hashes >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        ).view(np.uint8)
        votes = np.add.reduceat(
            counts.reshape(-1, 8), first_chunk, axis=0, dtype=np.int64
        )
        result[non_empty] |= (2 * votes > sizes[non_empty, None]).astype(
            np.uint8
        ) << bit
    return result.view(np.int64).ravel()


def split_bits(bits: Sequence[int], count: int) -> list[Sequence[int]]:
    """Split bit positions into `count` consecutive blocks of nearly equal length."""
    return [
        bits[len(bits) * i // count : len(bits) * (i + 1) // count]
        for i in range(count)
    ]


def bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def union_within_distance(
    union_find: UnionFind,
    fingerprints: np.ndarray,
    order: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    max_distance: int,
) -> None:
    """Union each node with its candidates that are within Hamming distance `max_distance`.

    The candidates for node order[i] are order[starts[i] : starts[i] + counts[i]].
    """
    hashes = fingerprints[order].view(np.uint64)
    queries = np.flatnonzero(counts)
    queries = queries[np.argsort(-counts[queries])]
    query_hashes = hashes[queries]
    candidate_starts = starts[queries]
    active_counts = np.searchsorted(-counts[queries], -np.arange(counts.max(initial=0)))
    for offset, n in enumerate(active_counts):
        distances = np.bitwise_count(
            query_hashes[:n] ^ hashes[offset:][candidate_starts[:n]]
        )
        if len(matches := np.flatnonzero(distances <= max_distance)):
            union_find.link(
                order[queries[matches]], order[candidate_starts[matches] + offset]
            )
