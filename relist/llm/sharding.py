"""Contiguous shards of nearly equal byte size, computed with a distributed prefix sum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relist.llm.frames import BROADCAST_ROWS, Corpus
from relist.sources.folders import materialize, save_parquet

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    order_by: Sequence[str] = ("doc_id",),
    row_bytes: int = 8,
    text_col: str = "text",
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and `slot` (consecutive from 0 within each shard).

    A row's size is the UTF-8 byte length of its text plus `row_bytes`. Rows are sorted by
    `order_by`, the total size is split into `n_shards` equal byte ranges, and each row is assigned
    to the range containing its midpoint. A shard therefore deviates from its target size by at most
    the size of the largest row.

    Rows are range-partitioned, sorted and materialized once. Each partition then computes its own
    running total, offset by the total size of the preceding partitions.

    Null text counts as zero bytes, and nulls sort last. Ties are broken by text hash, and duplicate
    rows get adjacent slots. Texts are never split, so shards may be empty next to a very long text
    or when there are fewer rows than shards. Empty input returns an empty result. Other columns
    pass through unless an output column overwrites them.
    """
    if n_shards < 1 or row_bytes < 1:
        raise ValueError("n_shards and row_bytes must be positive")
    corpus = Corpus(docs)
    text = corpus.name(text_col)
    with_size = corpus.rows.selectExpr(
        "*",
        f"coalesce(octet_length({text}), 0) + {row_bytes}L AS size",
        f"xxhash64({text}) AS text_hash",
        # Salt the sort key so that a heavily duplicated row can span several range partitions.
        "spark_partition_id() AS origin",
    )
    order = [
        *(F.asc_nulls_last(corpus.name(name)) for name in order_by),
        "text_hash",
        "origin",
    ]
    staged = materialize(
        with_size.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("place", _ROW_BITS))
        .drop("text_hash", "origin"),
        {"total": "coalesce(sum(size), 1)", "parts": "coalesce(max(part), 0) + 1"},
    )
    # Both lookup tables below have at most (partitions + shards) rows.
    can_broadcast = staged.metrics["parts"] + n_shards <= BROADCAST_ROWS
    join_hint = "broadcast" if can_broadcast else "merge"

    partition_offsets = (
        staged.rows.groupBy("part")
        .agg(F.sum("size").alias("bytes"))
        .selectExpr("part", "sum(bytes) OVER (ORDER BY part) - bytes AS start")
    )
    window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint_x2 = "cast(2 * (start + so_far) - size AS decimal(20))"
    shard = F.expr(
        f"int({midpoint_x2} * {n_shards} div {2 * staged.metrics['total']}) AS shard"
    )
    shard_ranges = (
        staged.rows.select(
            "part", "place", "size", F.sum("size").over(window).alias("so_far")
        )
        .join(partition_offsets.hint(join_hint), "part")
        .groupBy("part", shard)
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY shard ORDER BY part) - n AS first_slot"
        )
    )
    sharded = (
        staged.rows.join(shard_ranges.hint(join_hint), "part")
        .filter("place >= first AND place < first + n")
        .withColumn("slot", F.expr("first_slot + place - first"))
    )
    return corpus.restore(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=N`.

    A shard may span several files, as each task writes the rows it holds. Each file is sorted by
    `slot`.
    """
    save_parquet(
        sharded.sortWithinPartitions("shard", "slot"), path, partition_by="shard"
    )
