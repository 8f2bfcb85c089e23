"""Tests for the queries and the corpus pipeline on the sample tables."""

import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from relist.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.made_up import collect_sorted
from tests.support.brute_force import table
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    values,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row for row in table(sample_dir, "labels")}


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return collect_sorted(queries.toxicity_scores(spark, sample_dir))


@pytest.fixture
def result(spark, sample_dir, texts):
    """Return a function that collects a query's rows and asserts there is one per document."""

    def run_query(query):
        rows = collect_sorted(query(spark, sample_dir))
        assert [row.doc_id for row in rows] == sorted(texts)
        return rows

    return run_query


def reference_digests(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    decoded = library.decode(ids, skip_special_tokens=False)
    packed = struct.pack(f"<{len(ids)}I", *ids)
    return len(ids), sha256(packed).hexdigest(), sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS, id="urls"),
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="benchmark"
        ),
    ],
)
def test_query_matches_duckdb(spark, sample_dir, query, statement):
    actual_df, (columns, expected) = query(spark, sample_dir), run_duckdb_query(
        statement, sample_dir
    )
    assert actual_df.columns == columns
    assert_same_rows(collect_rows(actual_df), expected)


def test_deduplicated_lines(result, texts):
    rows = result(queries.deduplicated_lines)
    assert {row.doc_id: row.text for row in rows} == brute_force.deduplicate_lines(
        texts
    )


def test_token_counts_and_digests(result, texts, library):
    for counts, row in zip(result(queries.token_counts), result(queries.token_digests)):
        text = texts[row.doc_id]
        assert row[1:] == reference_digests(library, text)
        assert counts[1:4] == (len(text.encode()), row.n_tokens, row.n_tokens > 2048)


def test_balanced_shards(result, texts):
    rows = result(queries.balanced_shards)
    rows_per_shard = Counter()
    for row in rows:
        data = texts[row.doc_id].encode()
        expected = (
            len(data) + 8,
            zlib.crc32(data),
            "bytes",
            rows_per_shard[row.shard],
            None,
        )
        assert (
            row.size,
            row.text_crc32,
            row.law,
            row.slot,
            row.grown_shard,
        ) == expected
        rows_per_shard[row.shard] += 1
    assert list(rows_per_shard) == sorted(rows_per_shard) and (
        rows[0].shard,
        rows[-1].shard,
    ) == (0, 23)


def test_quality_verdicts(result, texts, labels):
    rows = result(queries.quality_verdicts)
    for row in rows:
        assert (
            row.asDict().items()
            >= brute_force.quality_counts(texts[row.doc_id]).items()
        )
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(
        row.kept == labels[row.doc_id]["quality"] for row in eval_rows
    ) >= 0.95 * len(eval_rows)


def test_toxicity_scores(scores, labels):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores)
    correct = [
        row.predicted == labels[row.doc_id]["toxic"]
        for row in scores
        if row.doc_id in labels
    ]
    assert sum(correct) >= 0.85 * len(correct)


def test_training_excludes_held_out_labels(spark, sample_dir, labels, monkeypatch):
    monkeypatch.setattr(
        queries, "fit_toxicity", lambda docs_df, labels_df: values(labels_df, "doc_id")
    )
    train_ids = queries.train_toxicity_model(spark, None, sample_dir)
    assert set(train_ids) == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5
    }


def test_personal_data(result, texts):
    for row in result(queries.personal_data):
        spans = brute_force.find_base_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_near_duplicates(result, texts):
    expected = brute_force.find_near_duplicates(texts)
    for row in result(queries.near_duplicates):
        assert row[1:] == (f"{expected[row.doc_id][0]:016x}", expected[row.doc_id][1])


@pytest.mark.parametrize(
    ("query", "unwanted"),
    [
        (queries.balanced_shards, "Python|Arrow|Pandas|ExistingRDD"),
        (queries.personal_data, "Python|Arrow|Pandas|ExistingRDD|Exchange"),
        (queries.token_digests, "Exchange"),
        (queries.benchmark_overlap, "Exchange"),
        (queries.url_verdicts, "Exchange|html"),
    ],
)
def test_physical_plan_avoids_expensive_operations(spark, sample_dir, query, unwanted):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(unwanted, plan)


def test_pipeline_applies_stages_in_order(spark, sample_dir, texts, scores, library):
    non_toxic = {row.doc_id: texts[row.doc_id] for row in scores if not row.predicted}
    line_deduped = brute_force.deduplicate_lines(non_toxic)
    groups = brute_force.find_near_duplicates(line_deduped)
    canonical = {
        doc_id: text
        for doc_id, text in line_deduped.items()
        if groups[doc_id][1] == doc_id
    }
    benchmark_items = [tuple(row.values()) for row in table(sample_dir, "benchmark")]
    contamination = brute_force.measure_contamination(
        canonical.values(), benchmark_items
    )
    clean_ids = [
        doc_id for doc_id, (_, n_hit, _) in zip(canonical, contamination) if not n_hit
    ]
    assert (
        len(clean_ids) < len(canonical) < len(non_toxic) < len(texts)
        and line_deduped != non_toxic
    )

    rows = collect_sorted(corpus_pipeline.run(spark, sample_dir))
    assert [row[:4] for row in rows] == [
        (key, *reference_digests(library, canonical[key])) for key in clean_ids
    ]
