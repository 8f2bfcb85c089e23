"""Exact token counts, with oversized documents split into overlapping chunks across tasks.

A chunk that starts or ends mid-word is tokenized incorrectly at that boundary. Between its first
and last stable cut (see `relist.llm.tokenizer`), however, its tokens match those of the full text.
Adjacent chunks therefore overlap, and their counts are merged at a stable cut that both contain.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relist.llm.arrays import TextArray, sizes_to_offsets, concat_ranges
from relist.llm.batches import broadcast_object, apply_kernel
from relist.llm.frames import Corpus, lookup
from relist.llm.tokenizer import Encoding, Tokenizer
from relist.sources.folders import MaterializedRows, materialize

# Multiplier applied to a document's overlap when two adjacent chunks share no stable cut.
OVERLAP_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `n_chunks`, the number of chunks used for the count.

    Counts match the `tokenizers` library on the full text, with no special tokens added. Texts
    longer than `chunk_chars` characters are split into chunks that overlap the next chunk by
    `overlap_chars`. If the chunks fail to align, the document is retried with larger overlaps, in
    the worst case as a single chunk. Neither setting affects the token counts.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows are preserved, and each
    distinct oversized text is counted only once. Empty input returns an empty result. Other columns
    pass through unless an output column overwrites them.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    corpus = Corpus(docs)
    tokenizer_bc = broadcast_object(docs.sparkSession, tokenizer)
    text = corpus.text(text_col)
    n_bytes = F.coalesce(F.octet_length(corpus.name(text_col)), F.lit(0)).cast("long")
    # Check the byte length first: it is O(1), whereas the character length requires a scan.
    is_oversized = F.when(
        n_bytes > chunk_chars, F.length(text) > chunk_chars
    ).otherwise(False)

    def count_batch_tokens(column: pa.Array) -> dict:
        texts = TextArray.of(column)
        return {
            "n_tokens": np.diff(tokenizer_bc.value.encode(texts).before(texts.bounds))
        }

    regular_df = apply_kernel(
        corpus.rows.filter(~is_oversized), count_batch_tokens, "n_tokens long", text
    )
    counted_df = regular_df.withColumn("n_chunks", F.lit(1).cast("long"))

    oversized = materialize(
        corpus.rows.filter(is_oversized).withColumn(
            "digest", F.unhex(F.sha2(text, 256))
        )
    )
    if oversized.count:
        texts_df = oversized.rows.select("digest", text.alias("text"))
        counts = _count_with_adaptive_overlap(
            texts_df, tokenizer_bc, chunk_chars, overlap_chars
        )
        joined_df = lookup(oversized.rows, "digest", counts, "counts")
        counted_df = counted_df.unionByName(
            joined_df.select(*corpus.rows.columns, "counts.*")
        )
    return corpus.restore(
        counted_df.withColumn("n_bytes", n_bytes), "n_bytes", "n_tokens", "n_chunks"
    )


def _count_with_adaptive_overlap(
    texts_df: DataFrame, tokenizer_bc: Broadcast, chunk_chars: int, overlap_chars: int
) -> MaterializedRows:
    """Return `digest` and `counts` per distinct text, retrying unaligned ones with more overlap."""
    attempts = []
    while True:
        merged_df = _merge_chunk_counts(
            _encode_chunks(texts_df, tokenizer_bc, chunk_chars, overlap_chars)
        )
        attempts.append(materialize(merged_df, {"failed": "count_if(NOT aligned)"}))
        if not (n_failed := attempts[-1].metrics["failed"]):
            break
        failed_df = attempts[-1].rows.filter("NOT aligned").select("digest", "aligned")
        flagged_df = lookup(
            texts_df, "digest", MaterializedRows(failed_df, n_failed, {}), "aligned"
        )
        texts_df = materialize(flagged_df.filter("NOT aligned").drop("aligned")).rows
        overlap_chars = min(overlap_chars * OVERLAP_GROWTH_FACTOR, 2**31 - 1)
        chunk_chars = max(chunk_chars, overlap_chars)
    counts_df = reduce(
        DataFrame.union, (attempt.rows.filter("aligned") for attempt in attempts)
    )
    return MaterializedRows(counts_df.select("digest", "counts"), attempts[0].count, {})


def _encode_chunks(
    texts_df: DataFrame, tokenizer_bc: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into overlapping chunks and compute `n_tokens`, `head` and `tail` for each.

    `head` and `tail` map each stable cut in an overlap to the number of preceding tokens. Cuts are
    byte offsets from the start of the overlap, so `tail` keys match the next chunk's `head` keys.
    """
    chunks_sql = f"""transform(pieces, (piece, number) -> struct(
        number,
        concat(piece, coalesce(left(get(pieces, number + 1), {overlap_chars}), '')) AS text,
        octet_length(left(piece, {overlap_chars})) AS head_end,
        octet_length(piece) AS tail_start))"""
    chunks_df = (
        texts_df.selectExpr(
            "digest",
            f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0) AS pieces",
        )
        .selectExpr(
            "digest", f"inline({chunks_sql}) AS (number, text, head_end, tail_start)"
        )
        .dropDuplicates(["digest", "number"])
    )

    def encode_batch(
        column: pa.Array, head_end: pa.Array, tail_start: pa.Array
    ) -> dict:
        chunks = TextArray.of(column)
        encoding = tokenizer_bc.value.encode(chunks)
        starts = chunks.bounds[:-1]
        ends = chunks.bounds[1:]
        return {
            "n_tokens": np.diff(encoding.before(chunks.bounds)),
            "head": _cuts_between(
                encoding, starts, starts, starts + head_end.to_numpy()
            ),
            "tail": _cuts_between(
                encoding, starts, starts + tail_start.to_numpy(), ends
            ),
        }

    schema = "n_tokens long, head map<long, long>, tail map<long, long>"
    input_cols = map(F.col, ("text", "head_end", "tail_start"))
    return apply_kernel(chunks_df, encode_batch, schema, *input_cols).drop("text")


def _cuts_between(
    encoding: Encoding, chunk_starts: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.Array:
    """For each chunk, map the cuts strictly between `low` and `high` to the preceding token count.

    The bounds are exclusive because chunk boundaries may not be stable cuts in the full text.
    """
    first_cut = np.searchsorted(encoding.cuts, low, "right")
    n_cuts = np.maximum(np.searchsorted(encoding.cuts, high) - first_cut, 0)
    cut_indices = concat_ranges(first_cut, n_cuts)
    offsets = encoding.cuts[cut_indices] - np.repeat(low, n_cuts)
    tokens_before = encoding.ids_before[cut_indices] - np.repeat(
        encoding.before(chunk_starts), n_cuts
    )
    return pa.MapArray.from_arrays(
        pa.array(sizes_to_offsets(n_cuts), pa.int32()), offsets, tokens_before
    )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Aggregate chunks into per-text `counts`, valid only if all adjacent chunks `aligned`."""
    next_head = F.lead("head").over(Window.partitionBy("digest").orderBy("number"))
    common_cut_sql = "array_min(array_intersect(map_keys(tail), map_keys(following)))"
    contribution_sql = (
        "if(following IS NULL, n_tokens, tail[common] - following[common])"
    )
    return (
        chunks_df.withColumn("following", next_head)
        .withColumn("common", F.expr(common_cut_sql))
        .withColumn("share", F.expr(contribution_sql))
        .groupBy("digest")
        .agg(
            F.expr("count(share) = count(*) AS aligned"),
            F.expr("struct(sum(share) AS n_tokens, count(*) AS n_chunks) AS counts"),
        )
    )
