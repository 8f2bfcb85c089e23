"""Tests that contamination search matches an exhaustive n-gram lookup but skips most positions."""

import random

import numpy as np
import pytest

from relist.llm.decontamination import WuManber, find_contamination
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_texts,
    create_documents_df,
    random_sentence,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("width", "max_index_bytes"), [(10, 10**6), (10, 700), (5, 10**6)]
)
def test_contamination_matches_brute_force(spark, width, max_index_bytes):
    fragments = ["a ", "B, ", "b\n", "é-", "7_"]
    items = [
        (n % 25, text)
        for n, text in enumerate(random_texts(1, 30, fragments, 22))
        if len(text) > 9
    ]
    items += [(None, "one two"), (100, None), (101, "?!"), (102, "THREE"), *items[:2]]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(2, 300, fragments, 60),
        *random_texts(3, 3, fragments, 3000),
    ]
    texts += [f"x {text} y" for _, text in items]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA).coalesce(1),
        window_words=width,
        max_index_bytes=max_index_bytes,
    )
    expected = list(brute_force.measure_contamination(texts, items, width))
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in collect_sorted(result_df)
    ] == expected


def test_spans_cover_passage_and_do_not_cross_documents(spark):
    passage = random_sentence(random.Random(0), 14).removesuffix(".")
    words = passage.split()
    texts = [f"😀 für ({passage}) end", " ".join(words[:7]), " ".join(words[7:])]
    benchmark_df = spark.createDataFrame([(1, passage)], ITEMS_SCHEMA).coalesce(1)
    rows = collect_sorted(
        find_contamination(
            create_documents_df(spark, texts, partitions=1), benchmark_df
        )
    )
    assert [texts[0][span.start : span.end] for span in rows[0].spans] == [passage]
    assert [row.contaminated for row in rows] == [True, False, False]
    clean_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df.limit(0)
    )
    assert clean_df.filter("NOT contaminated").count() == 3


def test_shift_table_skips_most_positions(monkeypatch):
    rng = np.random.default_rng(0)
    item = rng.integers(500, size=200)
    text = rng.integers(500, size=50_000)
    text[30_000:30_010] = item[40:50]
    searcher = WuManber(item, np.arange(191), 10)
    probe_counts = []
    original_slot = WuManber._slot

    def spy_slot(self, symbols, ends):
        probe_counts.append(len(ends))
        return original_slot(self, symbols, ends)

    monkeypatch.setattr(WuManber, "_slot", spy_slot)
    assert searcher.search(text).tolist() == [[30_000], [40]]
    assert sum(probe_counts) < len(text) / 6
