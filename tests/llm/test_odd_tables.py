"""Edge case tests for every operator and stage.

Covers nulls, long texts, duplicates, conflicting column names and empty tables.
"""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from relist.llm import bpe, queries
from relist.llm.decontamination import find_contamination
from relist.llm.line_dedup import dedup_lines
from relist.llm.near_dedup import find_near_duplicate_groups
from relist.llm.pii import detect_pii
from relist.llm.quality import fit_line_model, evaluate_quality
from relist.llm.sharding import assign_shards
from relist.llm.token_counts import count_tokens
from relist.llm.toxicity import fit_toxicity, score_toxicity
from relist.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.made_up import EDGE_CASE_TEXTS, random_sentence

# Column names that operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = """_0 _1 _made _salt doc id label fold features prediction probability raw digest lines
first part place best match found confirmed fingerprint a.b `""".split()

# Output column names. The operator that produces one overwrites any input column of that name.
RESULT_COLUMNS = (
    "SCORE n_tokens n_words n_lines spans size kept contaminated verdict".split()
)

# Each operator and its expected output for the row with null text and url.
OPERATORS = {
    "line_dedup": (
        lambda docs, inputs: dedup_lines(docs),
        {"text": None, "removed_lines": []},
    ),
    "token_counts": (
        lambda docs, inputs: count_tokens(docs, inputs["tokenizer"]),
        {"n_bytes": 0, "n_tokens": 0},
    ),
    "sharding": (
        lambda docs, inputs: assign_shards(docs, 3),
        {"size": 8, "shard": 0, "slot": 0},
    ),
    "quality": (
        lambda docs, inputs: evaluate_quality(
            docs, fit_line_model(docs, inputs["labels"])
        ),
        {"n_words": 0, "kept": False, "content_share": 0},
    ),
    "toxicity": (
        lambda docs, inputs: score_toxicity(
            docs, fit_toxicity(docs, inputs["labels"], n_trees=2)
        ),
        {"is_toxic": False},
    ),
    "url_filter": (
        lambda docs, inputs: apply_url_rules(
            docs, create_rule_table(docs.sparkSession, queries.URL_RULES)
        ),
        {"host": "", "path": "", "rule": None, "verdict": "allow"},
    ),
    "bpe": (
        lambda docs, inputs: bpe.decode(
            bpe.encode(docs, inputs["tokenizer"]), inputs["tokenizer"]
        ),
        {"token_ids": [], "n_tokens": 0, "decoded": ""},
    ),
    "decontamination": (
        lambda docs, inputs: find_contamination(docs, inputs["benchmark"]),
        {"n_words": 0, "item_ids": [], "contaminated": False},
    ),
    "pii": (lambda docs, inputs: detect_pii(docs), {"spans": [], "redacted": None}),
    "near_dedup": (
        lambda docs, inputs: find_near_duplicate_groups(docs),
        {"fingerprint": 0, "component_id": 0},
    ),
}

# Number of edge case rows each stage is expected to remove.
EXPECTED_REMOVED_COUNTS = {
    "line_dedup": 0,
    "simhash_near_dedup": 7,
    "decontamination": 1,
    "bpe": 0,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd-corpus")
    long_text = (
        "\n".join(random_sentence(random.Random(n), 50) for n in range(400))
        + " é" * 1_000_000
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (4, "one"),
        (4, "other"),
        (None, None),
    ]
    rows += [(None, "one"), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {
            "url": F.concat(F.lit("x://a.com/"), "text"),
            "n_chars": F.lit(None).cast("long"),
        }
    )
    labels = [(n, n % 2, int(n == 12)) for n in range(14)] + [
        (None, 1, 1),
        (5, None, None),
    ]
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, "La la"), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    extra = (
        F.lit(f"own {name}").alias(name)
        for name in (*CONFLICTING_COLUMNS, *RESULT_COLUMNS)
    )
    return queries.read(spark, folder, "documents").select(
        "*", *extra, F.lit(None).alias("void")
    )


@pytest.fixture(scope="module")
def results(spark, folder, docs, tokenizer):
    """Yield futures for the schema and rows of each run.

    Runs are submitted concurrently because each one alone leaves most cores idle.
    """
    inputs = {
        name: queries.read(spark, folder, name) for name in ("labels", "benchmark")
    }
    inputs["tokenizer"] = tokenizer
    runs = {
        ("operator", name): partial(run, inputs=inputs)
        for name, (run, _) in OPERATORS.items()
    }
    for name, stage in corpus_pipeline.STAGES:
        runs["stage", name] = partial(stage, spark, sf_dir=folder)

    def run_and_collect(run, df):
        result_df = run(df)
        return result_df.dtypes, [row.asDict() for row in result_df.collect()]

    with ThreadPoolExecutor(6) as pool:
        yield {
            (*key, scenario): pool.submit(run_and_collect, run, df)
            for scenario, df in {"odd": docs, "empty": docs.limit(0)}.items()
            for key, run in runs.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(results, docs, name):
    dtypes, rows = results["operator", name, "odd"].result()
    assert len(rows) == docs.count()
    [null_text_row] = [row for row in rows if row["doc_id"] == 0]
    assert {key: null_text_row[key] for key in OPERATORS[name][1]} == OPERATORS[name][1]
    assert len({column.lower() for column, _ in dtypes}) == len(dtypes)
    if name != "near_dedup":
        assert all(
            row[column] == f"own {column}"
            for row in rows
            for column in CONFLICTING_COLUMNS
        )
    assert results["operator", name, "empty"].result() == (dtypes, [])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases(results, docs, name):
    dtypes, rows = results["stage", name, "odd"].result()
    assert 0 in {row["doc_id"] for row in rows}
    if name in EXPECTED_REMOVED_COUNTS:
        assert len(rows) == docs.count() - EXPECTED_REMOVED_COUNTS[name]
    if name != "bpe":
        assert dtypes == docs.dtypes
        assert all(
            row[key] == f"own {key}"
            for row in rows
            for key in (*CONFLICTING_COLUMNS, *RESULT_COLUMNS)
        )
    assert results["stage", name, "empty"].result() == (dtypes, [])
