"""Candidate generation for near-duplicate lines, using a prefix filter with no false negatives.

One edit changes at most q of a line's word q-grams. If all lines sort their q-grams in the same
global order, two similar lines must share one among the first q * edits + 1 of each. These q-grams
are the blocking keys. Any order gives the same result, but ranking rare words first reduces
comparisons between unrelated lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from relist.llm.arrays import TextArray, owners, run_offsets, splitmix64
from relist.llm.edit_distance import max_edit_distance

NGRAM_SIZE = 3

# Number of hash buckets in the word frequency table.
WORD_HASH_BUCKETS = 2**18

# Average number of keys packed into one shuffle row.
PACK_KEYS = 256

# A key is identified by its bin and 32 hash bits. A collision only adds a comparison.
_ENTRY_DTYPE = np.dtype([("key", "<i4"), ("digest", "<i8")])

# Bins that will be split again need the full 64-bit key.
_FULL_ENTRY_DTYPE = np.dtype([("key", "<i8"), ("digest", "<i8")])

# Parallel arrays of blocking keys and their line digests.
Keys = tuple[np.ndarray, np.ndarray]


def _max_ngram_size(min_similarity: float) -> int:
    """Return the largest n-gram size for which the allowed edits cannot change every n-gram."""
    return max(q for q in range(1, NGRAM_SIZE + 1) if q * (1 - min_similarity) <= 1)


def key_counts(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the number of keys needed for each word count, or 0 if only exact matches are similar.

    A longer candidate allows more edits, but adds at least as many n-grams as those edits change.
    """
    max_changed = _max_ngram_size(min_similarity) * max_edit_distance(
        lengths, min_similarity
    )
    allows_edits = (lengths > 0) & (max_edit_distance(lengths + 1, min_similarity) >= 1)
    return np.where(allows_edits, max_changed.astype(np.int64) + 1, 0)


def select_rarest_ngrams(
    hashes: np.ndarray,
    offsets: np.ndarray,
    log_freqs: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each blocking key's row index and hash, given lines as a ragged array of word hashes."""
    ngram_size = _max_ngram_size(min_similarity)
    lengths = np.diff(offsets)
    # Pad both ends of every line so that each word appears in `ngram_size` n-grams.
    ngram_offsets = offsets + ngram_size * np.arange(len(offsets))
    ngram_count = ngram_offsets[-1]
    positions = np.arange(len(hashes)) + ngram_size * (owners(offsets) + 1)
    words = np.zeros(ngram_count + ngram_size, np.int64)
    word_scores = np.full(ngram_count + ngram_size, log_freqs.max() + 1, np.uint8)
    words[positions], word_scores[positions] = (
        hashes,
        log_freqs[hashes & WORD_HASH_BUCKETS - 1],
    )

    ngrams = words[:ngram_count]
    ngram_scores = word_scores[:ngram_count]
    for shift in range(1, ngram_size):
        ngrams = ngrams * 0x2545F4914F6CDD1D + words[shift : shift + ngram_count]
        ngram_scores = ngram_scores + word_scores[shift : shift + ngram_count]
    rows = owners(ngram_offsets)
    ranks = rows << 32 | ngram_scores.astype(np.int64) << 24 | ngrams >> 40 & 0xFFFFFF
    counts = key_counts(lengths, min_similarity)
    cutoffs = np.where(counts > 0, np.sort(ranks)[ngram_offsets[:-1] + counts - 1], -1)
    selected = np.flatnonzero(ranks <= cutoffs[rows])
    return rows[selected], splitmix64(ngrams[selected])


def packed(
    found: Iterator[Keys], fan_out: int, step: int, n_steps: int
) -> Iterator[pa.RecordBatch]:
    """Partition keys into `fan_out` bins, packing about `PACK_KEYS` per row to reduce shuffle cost.

    Step 0 accepts any keys. Each later step splits a single `bin` from the previous step.
    """
    dtype, shift = (_ENTRY_DTYPE, 32) if step == n_steps - 1 else (_FULL_ENTRY_DTYPE, 0)
    n_bins = fan_out ** (step + 1)
    for keys, digests in _batch_keys(found, fan_out * PACK_KEYS):
        # Floor division is much faster than modulo in NumPy.
        bins = keys - keys // n_bins * n_bins
        order, offsets = _sort_and_group(bins // fan_out**step)
        entries = np.empty(len(keys), dtype)
        entries["key"], entries["digest"] = keys >> shift, digests
        raw = entries.take(order).view(np.uint8).tobytes()
        payloads = TextArray(raw, offsets * dtype.itemsize).to_arrow().cast(pa.binary())
        yield pa.record_batch({"bin": bins[order[offsets[:-1]]], "entries": payloads})


def unpacked(batch: pa.RecordBatch) -> Keys:
    """Deserialize the keys and digests produced by `packed` in any step except the last."""
    entries = np.frombuffer(TextArray.of(batch["entries"]).raw, _FULL_ENTRY_DTYPE)
    return entries["key"], entries["digest"]


def _sort_and_group(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices for values of up to 32 bits, and the offsets of equal runs once sorted."""
    indexed_values = np.sort(values.astype(np.int64) << 32 | np.arange(len(values)))
    return indexed_values & 0xFFFFFFFF, run_offsets(indexed_values >> 32)


def _batch_keys(found: Iterator[Keys], size: int) -> Iterator[np.ndarray]:
    """Yield keys and digests as two-row arrays of `size` entries; the last may be smaller."""
    buffer, count = [], 0
    for keys, digests in found:
        buffer.append(np.stack((keys, digests)))
        count += len(keys)
        if count >= size:
            *full_batches, remainder = np.hsplit(
                np.hstack(buffer), range(size, count + 1, size)
            )
            buffer, count = [remainder], count % size
            yield from full_batches
    if count:
        yield np.hstack(buffer)


def group_by_shared_key(
    batches: Iterator[pa.RecordBatch], max_keys: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `digest` and group id (`circle`) of lines that share a key in one `packed` bin.

    The group id is a hash of the members, so lines that share many keys are compared only once.
    """
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(_unpack_entries(batch))
        if count > max_keys:
            # Most lines in a skewed bin share a key, so skip the search and emit one group per key.
            yield from map(_fallback_groups, chain(buffer, batches))
            return
    entries = np.concatenate([_unpack_entries(batch) for batch in buffer])
    order, offsets = _sort_and_group(entries["key"])
    sizes = np.diff(offsets)
    entries = entries.take(order[np.repeat(sizes > 1, sizes)])
    entries = entries.take(np.lexsort((entries["digest"], entries["key"])))
    entries = entries.take(run_offsets(entries)[:-1])

    digests = entries["digest"].copy()
    offsets = run_offsets(entries["key"])
    group_ids = np.add.reduceat(splitmix64(digests), offsets[:-1])
    sizes = np.diff(offsets)
    groups = owners(offsets)
    yield pa.record_batch({"digest": digests, "circle": group_ids[groups]}).filter(
        sizes[groups] > 1
    )


def _unpack_entries(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(TextArray.of(batch["entries"]).raw, _ENTRY_DTYPE)


def _fallback_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
    entries = _unpack_entries(batch)
    group_ids = splitmix64(entries["key"].astype(np.int64)) + batch["bin"][0].as_py()
    return pa.record_batch({"digest": entries["digest"].copy(), "circle": group_ids})
