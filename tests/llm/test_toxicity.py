"""Test that the toxicity model learns from labels and generalizes. The toxic terms are synthetic."""

import random

import pyarrow as pa
import pytest

from relist.llm.toxicity import dense_features, fit_toxicity, score_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_sentence,
    random_word,
)
from tests.support.compare import values


def random_text(rng, toxic):
    words = random_sentence(rng, rng.randint(20, 150)).split()
    for _ in range(rng.randint(2, 5) * toxic):
        words.insert(
            rng.randrange(len(words)), rng.choice(["blorp", f"zugzo{random_word(rng)}"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    docs_df = create_documents_df(
        spark, [*(random_text(rng, n % 4 == 0) for n in range(300)), *EDGE_CASE_TEXTS]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    edge_case_labels = [
        (0, 1),
        (1, None),
        (None, 1),
        (300, 0),
        (301, 0),
        (9999, 1),
        (2, 7),
    ]
    return docs_df, spark.createDataFrame(
        labels + edge_case_labels, "doc_id long, toxic int"
    ).coalesce(1)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, n_trees=5)


def test_model_is_accurate_and_calibrated_on_unseen_texts(spark, model):
    rng = random.Random(1)
    texts = [random_text(rng, n % 2) for n in range(200)]
    texts += [None, random_sentence(rng, 40) + " BL0RP! Zugz0new, zugzounseen", ""]
    rows = collect_sorted(score_toxicity(create_documents_df(spark, texts), model))
    assert sum(row.is_toxic == row.doc_id % 2 for row in rows) >= 200
    assert sum((row.score - row.doc_id % 2) ** 2 for row in rows) / len(rows) < 0.02
    assert [row.is_toxic for row in rows[200:]] == [False, True, False]
    assert rows[200].score == rows[202].score
    assert all(0 <= row.score <= 1 for row in rows)


def test_model_does_not_depend_on_partitioning(examples, model):
    docs_df, labels_df = examples
    refit_model = fit_toxicity(
        docs_df.repartition(3), labels_df.repartition(2), n_trees=5
    )
    assert collect_sorted(score_toxicity(docs_df, refit_model)) == collect_sorted(
        score_toxicity(docs_df, model)
    )


@pytest.mark.parametrize(
    ("chosen", "score"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_score_is_constant_when_a_class_is_missing(examples, chosen, score):
    docs_df, labels_df = examples
    scored_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df.filter(chosen)))
    assert set(values(scored_df, "score")) == {score}


def test_dense_features():
    lexicon = pa.table({"term": ["blorp", "zugz "], "weight": [0.8, 0.6]})
    texts = pa.array(["zugz and you", "blorp a b c d e YOU BL0RP, zugzo!?", None])
    features = {
        name: column.tolist() for name, column in dense_features(texts, lexicon).items()
    }
    expected = {
        "strongest_term": [0, 0.8, 0],
        "density_0.5": [0, 3 / 9, 0],
        "density_0.75": [0, 2 / 9, 0],
        "second_person": [1 / 3, 1 / 9, 0],
        "aimed_terms": [0, 2 / 3, 0],
        "capitals": [0, 2 / 9, 0],
        "punctuation": [0, 3 / 34, 0],
        "exclamations": [0, 2 / 9, 0],
        "disguised_terms": [0, 1 / 9, 0],
    }
    assert {name: features[name] for name in expected} == expected
