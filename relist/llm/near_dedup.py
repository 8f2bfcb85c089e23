"""Near-duplicate document detection using SimHash and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012): fingerprints within a small Hamming distance are within an even smaller distance
in at least one segment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from relist.llm.arrays import (
    TextArray,
    sizes_to_offsets,
    count_by_row,
    to_list_array,
    owners,
    concat_ranges,
    run_offsets,
)
from relist.llm.batches import apply_kernel
from relist.llm.components import UnionFind
from relist.llm.frames import Corpus, lookup
from relist.llm.hamming import (
    BITS,
    union_within_distance,
    simhash,
    bit_mask,
    split_bits,
)
from relist.llm.tiles import connect_in_tiles
from relist.sources.folders import MaterializedRows, materialize

SHINGLE_SEED = 42

# Approximate cost of shuffling one probe, measured in comparisons within a task.
_COMPARISONS_PER_PROBE = 400


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `id_col`, `fingerprint` (long) and near-duplicate group `component_id`.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it is
    set in more than half of the shingles' XXH64 hashes; a text with fewer than `shingle_words`
    words is a single shingle. Fingerprints match if their Hamming distance is at most
    `max_distance`. Each group is a connected component of matches, identified by its smallest id.

    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows and ids are preserved, and `component_id` is null only if every id in the group
    is null. Empty input returns an empty result. Other columns are ignored.
    """
    groups = _assign_groups(Corpus(docs), shingle_words, max_distance, id_col, text_col)
    return groups.select("doc.id", "fingerprint", "leader.id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last and ties broken by text hash. The choice
    among rows with the same id and text is arbitrary.
    """
    corpus = Corpus(docs)
    leaders = _assign_groups(
        corpus, shingle_words, max_distance, id_col, text_col
    ).filter("doc = leader")
    rows = corpus.rows.withColumn(
        "doc", corpus.identity(id_col, text_col)
    ).dropDuplicates(["doc"])
    return corpus.restore(
        rows.join(leaders.select("doc").distinct(), "doc", "left_semi")
    )


def _assign_groups(
    corpus: Corpus, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key (`doc`), `fingerprint` and group representative's key (`leader`)."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingle_words must be positive and max_distance from 0 to {BITS - 1}"
        )
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    rows = corpus.rows.select(corpus.identity(id_col, text_col), corpus.text(text_col))
    rows = apply_kernel(
        rows.toDF("doc", "text"), kernel, "fingerprint long", F.col("text")
    )
    fingerprinted = materialize(rows.select("doc", "fingerprint"))

    distinct_fingerprints = fingerprinted.rows.select("fingerprint").distinct()
    components = hamming_components(
        distinct_fingerprints, fingerprinted.count, max_distance
    )
    grouped = lookup(
        fingerprinted.rows, "fingerprint", components, "component"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    stats = grouped.groupBy("component").agg(
        F.min("doc").alias("leader"), F.count("*").alias("n")
    )
    leaders = materialize(stats.filter("n > 1").drop("n"))
    with_leader = lookup(grouped, "component", leaders, "leader")
    return with_leader.select(
        "doc", "fingerprint", F.coalesce("leader", "doc").alias("leader")
    )


def _compute_fingerprints(
    column: pa.Array, shingle_words: int
) -> dict[str, np.ndarray]:
    words = TextArray.of(column).lower_ascii().words()
    # Join the words with single spaces so that every shingle is a contiguous slice.
    all_words = to_list_array(words.to_arrow(), words.bounds[[0, -1]])
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)

    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], n_shingles))
    spans = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    hashes = (xxh64_intdigest(joined[start:end], SHINGLE_SEED) for start, end in spans)
    hashes = np.fromiter(hashes, np.uint64, len(starts))
    return {"fingerprint": simhash(hashes, sizes_to_offsets(n_shingles))}


def hamming_components(
    fingerprints: DataFrame,
    count: int,
    max_distance: int,
    n_segments: int | None = None,
) -> MaterializedRows:
    """Return `node` and `component` for fingerprints with a neighbour within `max_distance` bits.

    Each fingerprint is indexed in one hash table per segment and probes the slots in a small
    Hamming ball around its own. For each pair of slots, only the lower probes the higher. Each task
    returns a spanning forest of its verified matches, so a dense cluster never expands into all of
    its pairs. `n_segments` does not affect the result; the default minimizes the estimated cost for
    about `count` fingerprints.
    """
    n_segments = n_segments or min(
        range(1, max_distance // 2 + 2),
        key=lambda n: _estimate_search_cost(n, max_distance, count),
    )
    probes = [
        f"struct({segment} AS segment, {bit_mask(bits)}L AS mask, {bit_mask(flipped)}L AS flip)"
        for segment, (bits, radius) in enumerate(
            _search_radii(n_segments, max_distance)
        )
        for distance in range(radius + 1)
        for flipped in combinations(bits, distance)
    ]
    rows = (
        fingerprints.selectExpr("fingerprint", f"inline(array({', '.join(probes)}))")
        .withColumn("slot", F.expr("(fingerprint & mask) ^ flip"))
        .filter("slot >= (fingerprint & mask)")
        .selectExpr(
            "fingerprint AS node",
            "xxhash64(segment, slot) AS bucket",
            "flip = 0 is_entry",
        )
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    return connect_in_tiles(rows, verify, total=count * (len(probes) + n_segments) // 2)


def _search_radii(
    n_segments: int, max_distance: int
) -> list[tuple[Sequence[int], int]]:
    """Return each segment's bit positions and search radius.

    A pair that exceeds the radius in every segment differs in more than `max_distance` bits.
    """
    radius, remainder = divmod(max_distance, n_segments)
    widest_first = reversed(split_bits(range(BITS), n_segments))
    return [(bits, radius - (i > remainder)) for i, bits in enumerate(widest_first)]


def _estimate_search_cost(n_segments: int, max_distance: int, count: int) -> float:
    """Estimate the per-fingerprint cost of shuffling probes and comparing random collisions."""
    return sum(
        math.comb(len(bits), distance)
        * (_COMPARISONS_PER_PROBE + count / 2 ** len(bits))
        for bits, radius in _search_radii(n_segments, max_distance)
        for distance in range(radius + 1)
    )


def _verify_candidate_pairs(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the entries in its slot, and each entry with the preceding ones."""
    columns = ("node", "bucket", "is_entry", "in_core")
    nodes, slots, is_entry, in_core = (tile[name].to_numpy() for name in columns)
    order = np.lexsort((in_core, ~is_entry, slots))
    offsets = run_offsets(slots[order])
    slot = owners(offsets)
    n_preceding = np.arange(len(order)) - offsets[slot]
    n_non_core = count_by_row((is_entry & ~in_core)[order], offsets)[slot]
    n_entries = np.where(
        in_core[order], n_non_core, count_by_row(is_entry[order], offsets)[slot]
    )

    forest = UnionFind(len(order))
    union_within_distance(
        forest,
        nodes,
        order,
        offsets[slot],
        np.minimum(n_preceding, n_entries),
        max_distance,
    )
    roots = nodes[forest.roots()]
    return pa.table({"left": nodes[nodes != roots], "right": roots[nodes != roots]})
