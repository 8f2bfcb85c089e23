"""Tests for quality counts, CRF inference and a trained CRF's predictions on unseen documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from relist.llm.crf import LinearChainCRF
from relist.llm.quality import PRIOR, fit_line_model, evaluate_quality
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_texts,
    create_documents_df,
    random_sentence,
)


def test_quality_counts_match_brute_force(spark):
    fragments = ["a ", "b ", "é", "\n", "\n", "\r", "|", "\u00a0", "a b c\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(0, 300, fragments, 90),
        random_sentence(random.Random(0), 50),
    ]
    for row in evaluate_quality(create_documents_df(spark, texts)).collect():
        assert row.asDict().items() >= brute_force.quality_counts(row.text).items()
        assert not (row.kept and row.base_failed)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    label_sequences = np.array(list(product((0, 1), repeat=7)))
    transition_scores = [
        sum(crf.transitions[pair] for pair in pairwise(seq)) for seq in label_sequences
    ]
    scores = label_sequences @ features @ crf.weights + transition_scores
    decoded = crf.viterbi(np.vstack((features, features)), np.array([0, 7, 7, 14]))
    assert decoded.tolist() == 2 * label_sequences[scores.argmax()].tolist()
    probs = np.exp(scores) / np.exp(scores).sum()
    marginals, transitions = crf.marginals(features[None])
    assert marginals[0] == pytest.approx(probs @ label_sequences)
    assert transitions[0, 1] == pytest.approx(
        probs @ (np.diff(label_sequences) == 1).sum(axis=1)
    )


def test_content_share_determines_whether_document_is_kept(spark):
    rng = random.Random(1)
    article = random_sentence(rng, 60)
    menu = random_sentence(rng, 20).replace(" ", " | ")
    texts = [
        f"{menu}\n\n{article}",
        f"{article}\n{menu}\n{random_sentence(rng, 40).upper()}!!!",
    ]
    kept, dropped = collect_sorted(evaluate_quality(create_documents_df(spark, texts)))
    assert (kept.kept, kept.boilerplate_lines, kept.content) == (
        True,
        [0],
        f"\n{article}",
    )
    assert (dropped.kept, dropped.base_failed, dropped.boilerplate_lines) == (
        False,
        False,
        [1, 2],
    )
    assert dropped.content_share == 60 / 139


def test_trained_model_overrides_prior_on_unseen_documents(spark):
    """The synthetic labels mark numeric tables as high quality and unfinished sentences as low."""
    rng = random.Random(2)

    def generate_line(is_high_quality):
        numbers = " ".join(str(rng.randrange(10**6)) for _ in range(20))
        return (
            numbers if is_high_quality else random_sentence(rng, 20).removesuffix(".")
        )

    docs = create_documents_df(
        spark, ["\n".join(generate_line(n % 2) for _ in range(5)) for n in range(80)]
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS quality")
    holdout_df = docs.filter("doc_id >= 40")
    misclassified = "kept <> (doc_id % 2 = 1)"
    assert evaluate_quality(holdout_df, PRIOR).filter(misclassified).count() == 40
    assert (
        evaluate_quality(holdout_df, fit_line_model(docs, labels_df))
        .filter(misclassified)
        .count()
        == 0
    )
    assert fit_line_model(docs, labels_df.filter("quality = 1")) is PRIOR
