"""Tests that fingerprints, Hamming search and connected components match brute-force results."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from relist.llm import components, frames, hamming, near_dedup, tiles
from relist.llm.components import connected_components
from relist.llm.near_dedup import (
    drop_near_duplicates,
    hamming_components,
    find_near_duplicate_groups,
)
from relist.sources.folders import MaterializedRows
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_documents_df,
    random_sentence,
)
from tests.support.compare import values


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "one two three", random_sentence(rng, 600)]
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [texts[20].encode().upper().decode(), texts[30].replace(" ", " \n")]
    rows = find_near_duplicate_groups(create_documents_df(spark, texts)).collect()
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)))
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in rows
    } == expected
    # Some documents belong to their group only transitively.
    assert any(
        brute_force.hamming_distance(simhash, expected[root][0]) > 4
        for simhash, root in expected.values()
    )


def test_keeps_exactly_one_row_per_group(spark):
    a, b, c = (random_sentence(random.Random(seed), 30) for seed in range(3))
    rows = [
        (None, a),
        (7, a),
        (5, a),
        (5, a),
        (5, b),
        (None, c),
        (None, c),
        (9, None),
        (8, ""),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    actual = values(drop_near_duplicates(docs), "doc_id", "text")
    assert actual == sorted([(5, a), (5, b), (None, c), (8, "")], key=repr)


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(4, 2), (4, 3), (4, 5), (7, 4), (0, 1)]
)
def test_dense_cluster_components_match_brute_force(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(tiles, "TILE_WEIGHT", 4000 if segments == 2 else 100)
    rng, fingerprints = random.Random(segments), {0, -1, -(2**63)}
    for _ in range(150):
        mask = hamming.bit_mask(
            rng.sample(range(64), rng.randint(max_distance, max_distance + 1))
        )
        fingerprints |= {
            rng.choice(sorted(fingerprints)) ^ mask,
            rng.getrandbits(11) << 53,
        }
    fingerprints = sorted((value + 2**63) % 2**64 - 2**63 for value in fingerprints)
    df = spark.createDataFrame(
        [(value,) for value in set(fingerprints)], "fingerprint long"
    )
    result = hamming_components(
        df.coalesce(2), len(fingerprints), max_distance, segments
    )
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        pair for pair in pairs if brute_force.hamming_distance(*pair) <= max_distance
    ]
    label_components = brute_force.smallest_reachable
    assert label_components(fingerprints, result.rows.collect()) == label_components(
        fingerprints, expected_edges
    )


def test_optimal_segment_count_decreases_with_corpus_size():
    def choose_segment_count(count):
        return min(
            range(1, 4),
            key=lambda segments: near_dedup._estimate_search_cost(segments, 4, count),
        )

    assert [choose_segment_count(10**power) for power in (4, 8, 11)] == [3, 3, 2]


def test_skewed_bucket_takes_linear_work_and_preserves_connectivity(spark, monkeypatch):
    """Non-negative nodes form a clique, and each of the ten negative nodes has one edge into it."""
    monkeypatch.setattr(tiles, "TILE_WEIGHT", 100)
    rows_compared = spark.sparkContext.accumulator(0)

    def find_edges(tile):
        nodes = tile["node"].to_pylist()
        assert len(nodes) <= 100
        rows_compared.add(len(nodes))
        pairs = [(a, b) for a, b in combinations(nodes, 2) if min(a, b) >= 0 or a == -b]
        left, right = (
            pa.array([pair[end] for pair in pairs], pa.int64()) for end in (0, 1)
        )
        return pa.table({"left": left, "right": right})

    skewed_df = spark.range(-10, 3000).selectExpr("id AS node", "0 AS bucket")
    result = tiles.connect_in_tiles(skewed_df, find_edges, total=3010)
    assert values(result.rows.groupBy("component").count(), "count") == [3010]
    assert rows_compared.value < 4 * 3010


def test_connected_components_on_long_path_and_large_star(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 300)
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    edges = [
        *pairwise(range(1000)),
        *((-1, -node) for node in range(2, 500)),
        (5000, 5000),
    ]
    random.Random(0).shuffle(edges)
    result = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long").coalesce(6)
    )
    stats_df = result.rows.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(-499, -1, 499), (0, 999, 1000), (5000, 5000, 1)]
    assert sorted(row[1:] for row in stats_df.collect()) == expected


def test_large_lookup_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(4000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    table = MaterializedRows(session.range(3500).selectExpr("id", "id + 1"), 3500, {})
    result = frames.lookup(df, "key", table, "next").withColumn(
        "task", F.spark_partition_id()
    )
    result = result.toArrow().to_pandas()
    assert (len(result), (result.next == result.key + 1).sum()) == (4000, 3500)
    assert result.task.value_counts().max() < 800
