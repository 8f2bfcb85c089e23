"""Fuzzy line deduplication: keep one occurrence from each cluster of near-duplicate lines.

Candidate pairs are generated from blocking keys and pruned with word sketches; neither step has
false negatives. Only the remaining candidate lines are re-read to verify their edit distance, and
the documents themselves are shuffled once, to join them with the results.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from relist.llm.arrays import (
    TextArray,
    WordArray,
    sizes_to_offsets,
    byte_class,
    to_list_array,
    owners,
    concat_ranges,
    run_offsets,
    splitmix64,
    slice_by_size,
)
from relist.llm.batches import broadcast_object
from relist.llm.components import UnionFind
from relist.llm.edit_distance import max_edit_distance, are_similar
from relist.llm.frames import BROADCAST_ROWS, Corpus, bloom_prefilter, remove_lines
from relist.llm.line_keys import (
    WORD_HASH_BUCKETS,
    group_by_shared_key,
    key_counts,
    packed,
    select_rarest_ngrams,
    unpacked,
)
from relist.llm.tiles import TILE_WEIGHT, connect_in_tiles
from relist.session import releasing_shuffles
from relist.sources.folders import MaterializedRows, materialize

# Target average number of keys per bin, and the maximum that is grouped in memory at once.
BIN_KEYS = TILE_WEIGHT // 2
MAX_BIN_KEYS = 16 * TILE_WEIGHT

# Bytes of text processed at a time, sized so that the working arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024

# Maximum fan-out of one shuffle. A task buffers one row for each output bin.
MAX_WAYS = 8192

# Number of parts that each task splits its word counts into. Each part is aggregated separately.
WORD_COUNT_PARTS = 64

# Minimum bits per word in a line's sketch. More bits avoid more edit distance checks.
SKETCH_BITS = 3

# Target limit on duplicate rows (same id and text) sent to one task.
COPIES_PER_SALT = 10_000

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")

# Lines containing only ASCII and U+00C0 to U+00FF need no normalisation beyond lowercasing.
_NEEDS_FOLDING = byte_class(rb"[\xC2\xC4-\xF4]")
_SEPARATORS = regex.compile(r"[^\p{L}\p{M}\p{N}\xC0-\xFF]+|(?=\p{Han})|(?<=\p{Han})")

_SIGNATURE_SCHEMA = """n_keys long, lines array<
    struct<line_no: int, digest: long, digest_rest: long, n_words: int, sketch: binary>>"""

_WORD_COUNTS_SCHEMA = "word_counts array<binary>"
_PACKED_BIN_SCHEMA = "bin long, entries binary"

# SQL expressions for the weight that a sketch or a line adds to a tile.
_SKETCH_WEIGHT = "(1 + octet_length(sketch) div 128)"
_LINE_WEIGHT = "(1 + octet_length(line) div 64)"


def dedup_lines(
    docs: DataFrame,
    *,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove near-duplicate lines from every row, adding `n_lines` and zero-based `removed_lines`.

    Lines are split on "\\n" and normalised to lowercase NFKC words, where a word is a run of letters
    and digits or a single Han character. Two lines match if their word-level edit similarity is at
    least `min_similarity`, and every such pair is found. The first occurrence in each connected
    component is kept, ordered by id (nulls last), then text hash, then line number.

    Lines with no words are always kept and are excluded from `n_lines`, so null and empty texts are
    unchanged. A document whose lines are all removed has empty text. Long texts and lines are never
    truncated. Rows with the same id and text count as one document and all get the same result.
    Empty input gives empty output. Other columns pass through unless a result column replaces them.
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError("min_similarity must be from 0 to 1")
    corpus = Corpus(docs)
    rows = corpus.rows.withColumn("doc", corpus.identity(id_col, text_col))
    texts_df = rows.select("doc", corpus.text(text_col).alias("text"))
    signatures = _write_signatures(texts_df, min_similarity)
    signatures_df = signatures.rows.where("n_keys IS NOT NULL")

    with releasing_shuffles(docs.sparkSession):
        unique_lines = _distinct_lines(signatures_df)
        members = _find_candidate_groups(texts_df, signatures, min_similarity)
        candidates_df = _find_candidate_lines(members, unique_lines, min_similarity)
        components = _cluster_similar_lines(candidates_df, texts_df, min_similarity)
    clustered_df = components.rows.join(candidates_df.select("node", "first"), "node")
    canonical_df = clustered_df.groupBy("component").agg(
        F.min_by("node", "first").alias("node")
    )
    duplicates_df = clustered_df.join(canonical_df, "node", "left_anti")

    first_seen_df = unique_lines.rows.selectExpr(
        "first.doc", "first.line_no AS first", "NULL AS lost"
    )
    retained_df = (
        first_seen_df.union(
            duplicates_df.selectExpr("first.doc", "NULL", "first.line_no")
        )
        .groupBy("doc")
        .agg(
            F.array_except(F.collect_list("first"), F.collect_list("lost")).alias(
                "kept"
            )
        )
    )
    line_nos_df = signatures_df.selectExpr(
        "doc", "lines.line_no AS numbers"
    ).dropDuplicates(["doc"])
    removals_df = line_nos_df.join(retained_df, "doc", "left").selectExpr(
        "doc",
        "bigint(size(numbers)) AS n_lines",
        "array_except(numbers, coalesce(kept, array())) AS removed_lines",
    )
    internal_col = corpus.name(text_col)
    joined_df = _join_dedup_results(rows, removals_df, signatures_df)
    deduped_df = joined_df.withColumn(
        internal_col, remove_lines(internal_col, "removed_lines")
    )
    return corpus.restore(deduped_df, "n_lines", "removed_lines")


def _join_dedup_results(
    rows: DataFrame, results_df: DataFrame, signatures_df: DataFrame
) -> DataFrame:
    """Join each row to its document's result, salting heavily duplicated documents against skew."""
    n_salts = F.ceil(F.count("*") / COPIES_PER_SALT).alias("salts")
    hot_keys = materialize(signatures_df.groupBy("doc").agg(n_salts).where("salts > 1"))
    if not hot_keys.count:
        return rows.join(results_df, "doc", "left")
    hot_keys_df = hot_keys.rows.hint(
        "broadcast" if hot_keys.count <= BROADCAST_ROWS else "merge"
    )
    # Salt by input partition id, since nothing else distinguishes exact duplicates.
    rows = rows.withColumn("origin", F.spark_partition_id()).join(
        hot_keys_df, "doc", "left"
    )
    rows = rows.withColumn("salt", F.expr("pmod(origin, coalesce(salts, 1))"))
    exploded_salts = F.expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    results_df = results_df.join(hot_keys_df, "doc", "left").withColumn(
        "salt", exploded_salts
    )
    return rows.join(results_df.drop("salts"), ["doc", "salt"], "left")


def _normalise_lines(lines: pa.Array) -> WordArray:
    needs_folding = pa.array(TextArray.of(lines).count(_NEEDS_FOLDING) > 0)
    normalised = [
        _SEPARATORS.sub(" ", unicodedata.normalize("NFKC", line))
        for line in lines.filter(needs_folding).to_pylist()
    ]
    if normalised:
        lines = pc.replace_with_mask(
            lines, needs_folding, pa.array(normalised, lines.type)
        )
    return TextArray.of(pc.utf8_lower(lines)).words(_WORD_BYTES)


def _hash_lines(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit hash of each line's word sequence, as two rows of 64-bit halves."""
    buffer = memoryview(hashes)
    digests = b"".join(
        xxh3_128_digest(buffer[a:b]) for a, b in pairwise(offsets.tolist())
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a 2**k-bit bitmap for each line, setting one bit per word, including repeats."""
    sizes = 1 << np.ceil(
        np.log2(np.maximum(SKETCH_BITS * np.diff(offsets), 64))
    ).astype(np.int64)
    rows = owners(offsets)
    bit_offsets = sizes_to_offsets(sizes)
    words = np.sort(rows << 32 | hashes & 0xFFFFFFFF)
    word_runs = run_offsets(words)
    occurrence = np.arange(len(words)) - np.repeat(word_runs[:-1], np.diff(word_runs))
    bits = np.zeros(bit_offsets[-1], bool)
    bits[bit_offsets[rows] + (words + occurrence * 0x9E3779B1 & (sizes - 1)[rows])] = (
        True
    )
    return TextArray(np.packbits(bits).tobytes(), bit_offsets // 8).to_arrow()


def _compute_signatures(
    texts: pa.Array, min_similarity: float
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return each text's signature and the hashes of all words.

    A signature holds the line number, hash, word count and sketch of each line that contains a
    word, plus the total number of blocking keys.
    """
    split_lines = pc.split_pattern(texts.fill_null(""), "\n")
    words = _normalise_lines(split_lines.flatten())
    hashes = words.hashes()
    digests, digest_rests = _hash_lines(hashes, words.bounds)

    line_offsets = split_lines.offsets.to_numpy()
    lengths = np.diff(words.bounds)
    non_empty = np.flatnonzero(lengths)
    signatures = {
        "line_no": non_empty - line_offsets[owners(line_offsets)[non_empty]],
        "digest": digests[non_empty],
        "digest_rest": digest_rests[non_empty],
        "n_words": lengths[non_empty],
        "sketch": _build_sketches(hashes, words.bounds).take(non_empty),
    }
    structs = pa.record_batch(signatures).to_struct_array()
    lines = to_list_array(structs, np.searchsorted(non_empty, line_offsets))
    n_keys = np.diff(
        sizes_to_offsets(key_counts(lengths, min_similarity))[line_offsets]
    )
    return {"lines": lines, "n_keys": pa.array(n_keys)}, hashes


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch[part]


def _write_signatures(texts_df: DataFrame, min_similarity: float) -> MaterializedRows:
    """Materialize each `doc` with its signature, plus one row per task holding only `word_counts`.

    Counting words here avoids another scan of the texts.
    """
    result_fields = StructType.fromDDL(f"{_SIGNATURE_SCHEMA}, {_WORD_COUNTS_SCHEMA}")
    schema = StructType([texts_df.schema["doc"], *result_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_batch(n_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_HASH_BUCKETS, np.int64)
        for batch in _slice_batches(batches):
            signatures, hashes = _compute_signatures(batch["text"], min_similarity)
            np.add.at(counts, hashes & WORD_HASH_BUCKETS - 1, 1)
            yield build_batch(len(batch), doc=batch["doc"], **signatures)
        parts = [part.tobytes() for part in np.split(counts, WORD_COUNT_PARTS)]
        yield build_batch(1, word_counts=pa.array([parts]))

    return materialize(
        texts_df.mapInArrow(process_partition, schema),
        {"keys": "coalesce(sum(n_keys), 0)"},
    )


def _distinct_lines(signatures_df: DataFrame) -> MaterializedRows:
    """Return each distinct normalised line with a unique `node` id and its `first` occurrence."""
    return materialize(
        signatures_df.selectExpr("doc", "inline(lines)")
        .groupBy("digest", "digest_rest", "n_words", "sketch")
        .agg(F.min(F.struct("doc", "line_no")).alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
        .drop("digest_rest")
    )


def _log_word_frequencies(signatures: MaterializedRows) -> np.ndarray:
    """Return the log-scaled corpus word frequency for each of the `WORD_HASH_BUCKETS`."""

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            counts = np.frombuffer(TextArray.of(batch["counts"]).raw, np.int64)
            total += counts.reshape(len(batch), -1).sum(axis=0)
        scores = (2 * np.log2(1 + total)).astype(np.uint8)
        yield pa.record_batch({"part": batch["part"][:1], "scores": [scores.tobytes()]})

    counts_df = signatures.rows.selectExpr("posexplode(word_counts) AS (part, counts)")
    scores_df = counts_df.groupBy("part").applyInArrow(
        aggregate_counts, "part int, scores binary"
    )
    log_freqs = np.zeros(
        (WORD_COUNT_PARTS, WORD_HASH_BUCKETS // WORD_COUNT_PARTS), np.uint8
    )
    for part, scores in scores_df.collect():
        log_freqs[part] = np.frombuffer(scores, np.uint8)
    return log_freqs.ravel()


def _keys(
    texts: pa.Array, log_freqs: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys of the lines in `texts`, and the line digest for each key."""
    words = _normalise_lines(pc.split_pattern(texts, "\n").flatten().unique())
    hashes = words.hashes()
    line_indices, keys = select_rarest_ngrams(
        hashes, words.bounds, log_freqs, min_similarity
    )
    return keys, _hash_lines(hashes, words.bounds)[0][line_indices]


def _plan_fan_out(n_keys: int) -> tuple[int, int]:
    """Return the fan-out per shuffle and the number of shuffles needed to partition keys into bins.

    Bins may grow to half of `MAX_BIN_KEYS` before another shuffle is added.
    """
    n_steps = 1
    while 2 * n_keys > MAX_BIN_KEYS * MAX_WAYS**n_steps:
        n_steps += 1
    return min(math.ceil((n_keys / BIN_KEYS + 1) ** (1 / n_steps)), MAX_WAYS), n_steps


def _find_candidate_groups(
    texts_df: DataFrame, signatures: MaterializedRows, min_similarity: float
) -> DataFrame:
    """Group lines by shared blocking key, returning each line's `digest` and group id (`circle`)."""
    log_freqs = broadcast_object(
        texts_df.sparkSession, _log_word_frequencies(signatures)
    )
    (fan_out, n_steps), max_keys = (
        _plan_fan_out(signatures.metrics["keys"]),
        MAX_BIN_KEYS,
    )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (
            _keys(b["text"], log_freqs.value, min_similarity)
            for b in _slice_batches(batches)
        )
        yield from packed(keys, fan_out, 0, n_steps)

    def split_bins(packed_df: DataFrame, step: int) -> DataFrame:
        def repack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from packed(map(unpacked, batches), fan_out, step, n_steps)

        return packed_df.groupBy("bin").applyInArrow(repack_keys, _PACKED_BIN_SCHEMA)

    def find_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from group_by_shared_key(batches, max_keys)

    packed_df = (
        texts_df.select("text").dropna().mapInArrow(pack_keys, _PACKED_BIN_SCHEMA)
    )
    for step in range(1, n_steps):
        packed_df = split_bins(packed_df, step)
    return packed_df.groupBy("bin").applyInArrow(
        find_groups, "digest long, circle long"
    )


def _find_candidate_lines(
    members: DataFrame, unique_lines: MaterializedRows, min_similarity: float
) -> DataFrame:
    """Return distinct lines that may have a near-duplicate. Similar lines share a `bucket`."""
    sketches = materialize(
        members.repartition("digest")
        .distinct()
        .join(unique_lines.rows, "digest")
        .selectExpr("node", "n_words", "sketch", "circle AS bucket"),
        {"weight": f"coalesce(sum({_SKETCH_WEIGHT}), 0)"},
    )
    find_edges = partial(_find_spanning_edges, min_similarity=min_similarity)
    components = connect_in_tiles(
        sketches.rows, find_edges, sketches.metrics["weight"], _SKETCH_WEIGHT
    )
    return materialize(
        components.rows.toDF("node", "bucket").join(unique_lines.rows, "node")
    ).rows


def _cluster_similar_lines(
    candidates_df: DataFrame, texts_df: DataFrame, min_similarity: float
) -> MaterializedRows:
    """Return `node` and `component` for each distinct line with a verified near-duplicate."""
    locations_df = candidates_df.select(
        "first.*", "node", "n_words", "sketch", "bucket"
    )
    lines_df = (
        bloom_prefilter(texts_df, "doc", locations_df)
        .selectExpr("doc", "posexplode(split(text, chr(10))) AS (line_no, line)")
        .withColumn("first", F.struct("doc", "line_no"))
    )
    lines_df = (
        bloom_prefilter(lines_df, "first", candidates_df)
        .drop("first")
        .dropDuplicates(["doc", "line_no"])
        .join(locations_df, ["doc", "line_no"])
        .drop("doc", "line_no")
    )
    materialized = materialize(
        lines_df, {"weight": f"coalesce(sum({_LINE_WEIGHT}), 0)"}
    )
    find_edges = partial(_link_similar_lines, min_similarity=min_similarity)
    return connect_in_tiles(
        materialized.rows, find_edges, materialized.metrics["weight"], _LINE_WEIGHT
    )


def _link_similar_lines(tile: pa.Table, min_similarity: float) -> pa.Table:
    words = _normalise_lines(tile["line"].combine_chunks())
    word_ids = memoryview(words.coded()[0])
    lines = [word_ids[start:end] for start, end in pairwise(words.bounds.tolist())]
    return _find_spanning_edges(
        tile,
        min_similarity,
        lambda a, b: are_similar(lines[a], lines[b], min_similarity),
    )


def _edit_distance_lower_bound(
    sketches: TextArray, longer: np.ndarray, shorter: np.ndarray
) -> np.ndarray:
    """Count the sketch bits set only by the longer line of each pair. Each bit requires an edit."""
    blocks = np.frombuffer(sketches.raw, np.uint64)
    offsets = sketches.bounds
    sizes, short_sizes = (
        (offsets[rows + 1] - offsets[rows]) // 8 for rows in (longer, shorter)
    )
    block_indices = concat_ranges(np.zeros_like(sizes), sizes)
    long_bits = blocks[np.repeat(offsets[longer] // 8, sizes) + block_indices]
    # Repeat the smaller sketch to match the size of the larger one.
    block_indices &= np.repeat(short_sizes - 1, sizes)
    short_bits = blocks[np.repeat(offsets[shorter] // 8, sizes) + block_indices]
    return np.add.reduceat(
        np.bitwise_count(long_bits & ~short_bits),
        sizes_to_offsets(sizes)[:-1],
        dtype=np.int64,
    )


def _find_spanning_edges(
    tile: pa.Table,
    min_similarity: float,
    verify: Callable[[int, int], bool] | None = None,
) -> pa.Table:
    """Return edges connecting rows in each bucket that pass the sketch filter and optional `verify`.

    Each line is compared with lines of equal or shorter length whose length difference is within
    its maximum edit distance. Pairs already in the same component are skipped.
    """
    order = np.lexsort((tile["n_words"].to_numpy(), tile["bucket"].to_numpy()))
    nodes, lengths, buckets, in_core = (
        tile[name].to_numpy()[order]
        for name in ("node", "n_words", "bucket", "in_core")
    )
    sketches = TextArray.of(tile["sketch"].combine_chunks().take(order))
    max_edits = max_edit_distance(lengths, min_similarity).astype(np.int64)
    sort_keys = owners(run_offsets(buckets)) << 32 | lengths
    window_starts = np.searchsorted(sort_keys, sort_keys - max_edits)

    union_find = UnionFind(len(nodes))
    core = np.flatnonzero(in_core)
    union_find.link(core[1:], core[:-1])
    queries = candidates = np.arange(len(nodes))
    roots_changed = True
    while len(queries):
        if roots_changed:
            roots = union_find.roots()
            offsets = run_offsets(roots)
            run_starts = offsets[owners(offsets)]
        active = candidates > window_starts[queries]
        queries = queries[active]
        candidates = candidates[active] - 1
        disjoint = roots[queries] != roots[candidates]
        left = queries[disjoint]
        right = candidates[disjoint]
        is_match = _edit_distance_lower_bound(sketches, left, right) <= max_edits[left]
        if verify:
            for i in np.flatnonzero(is_match):
                is_match[i] = verify(order[left[i]], order[right[i]])
        union_find.link(left[is_match], right[is_match])
        candidates = np.where(disjoint, candidates, run_starts[candidates])
        roots_changed = is_match.any()
    root_nodes = nodes[union_find.roots()]
    return pa.table({"left": nodes, "right": root_nodes}).filter(nodes != root_nodes)
