"""Test that shards are contiguous, balanced and independent of input partitioning."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from relist.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
)
from tests.support.compare import values


@pytest.fixture
def unmerged(spark):
    """Return a session without AQE coalescing, so range partitions stay separate as for a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("ranges", [1, 7])
def test_shards_follow_global_prefix_sum(unmerged, ranges):
    unmerged.conf.set("spark.sql.shuffle.partitions", ranges)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("é" * rng.randrange(300) for _ in range(500))]
    sizes = [len((text or "").encode()) + 8 for text in texts]
    expected = []
    rows_per_shard = Counter()
    bytes_per_shard = Counter()
    for size, end in zip(sizes, accumulate(sizes)):
        shard = (2 * end - size) * 24 // (2 * sum(sizes))
        expected.append((size, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        bytes_per_shard[shard] += size
    sharded_df = assign_shards(create_documents_df(unmerged, texts).repartition(3), 24)
    assert [row[2:] for row in collect_sorted(sharded_df)] == expected
    assert all(
        abs(bytes_per_shard[shard] - sum(sizes) / 24) <= max(sizes)
        for shard in range(24)
    )


def test_duplicate_rows_are_spread_evenly_across_shards(unmerged, tmp_path):
    docs_df = unmerged.createDataFrame([(None, "same")] * 60, DOCUMENTS_SCHEMA)
    write_shards(assign_shards(docs_df, 4), str(tmp_path / "shards"))
    written_df = unmerged.read.parquet(str(tmp_path / "shards"))
    expected = [(shard, slot, "same") for shard in range(4) for slot in range(15)]
    assert sorted(values(written_df, "shard", "slot", "text")) == expected


def test_long_document_is_not_split_across_shards(spark):
    sharded_df = assign_shards(create_documents_df(spark, ["a", "b" * 10_000, "c"]), 5)
    assert values(sharded_df, "doc_id", "shard", "slot") == [
        (0, 0, 0),
        (1, 2, 0),
        (2, 4, 0),
    ]
