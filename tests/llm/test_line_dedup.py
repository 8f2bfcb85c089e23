"""Tests that fuzzy line deduplication matches a brute-force comparison of all line pairs."""

import random
import time
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from relist.llm import edit_distance, frames, line_dedup, line_keys, tiles
from relist.llm.line_dedup import dedup_lines
from relist.session import releasing_shuffles
from relist.sources.folders import materialize
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_texts,
    create_documents_df,
    random_sentence,
)
from tests.support.compare import values


@pytest.mark.parametrize("strip_rows", [3, 64])
def test_edit_distance(monkeypatch, strip_rows):
    monkeypatch.setattr(edit_distance, "STRIP_ROWS", strip_rows)
    for left, right in zip(
        random_texts(1, 500, "abc", 15), random_texts(2, 500, "abc", 15)
    ):
        expected = brute_force.edit_distance(left, right)
        assert edit_distance.edit_distance(left, right) == expected
        is_similar = 5 * expected <= 2 * max(len(left), len(right))
        assert edit_distance.are_similar(left, right, 0.6) == is_similar


@pytest.fixture(scope="module")
def variants():
    """Return documents built by mutating a few seed lines, and their expected deduplicated text."""
    rng = random.Random(4)
    lines = [random_sentence(rng, n_words) for n_words in (5, 12, 40, 40, 70)]
    for _ in range(150):
        lines.append(replace_random_words(rng, rng.choice(lines), rng.randint(0, 2)))
    # Reordered words produce the same sketch but fail the edit distance check.
    lines += [
        " ".join(rng.sample(line.split(), len(line.split()))) for line in lines[:30]
    ]
    lines += [
        f"{line} {rng.randrange(9)}th {rng.randrange(999)}" for line in lines[:12] * 2
    ]
    rng.shuffle(lines)
    texts = [*EDGE_CASE_TEXTS, *("\n".join(lines[start::40]) for start in range(40))]
    return texts, brute_force.deduplicate_lines(dict(enumerate(texts)))


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, variants, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(line_dedup, "BIN_KEYS", 0.01)
        monkeypatch.setattr(line_dedup, "MAX_BIN_KEYS", 10)
        monkeypatch.setattr(tiles, "TILE_WEIGHT", 40)
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(frames, "FILTER_WORDS", 1)
    texts, expected = variants
    assert (
        dict(values(dedup_lines(create_documents_df(spark, texts)), "doc_id", "text"))
        == expected
    )

    def get_distinct_lines(corpus):
        return {line for text in corpus if text for line in text.split("\n")}

    assert (
        len(get_distinct_lines(expected.values())) < len(get_distinct_lines(texts)) - 20
    )


@pytest.fixture
def shuffled_packs(spark, monkeypatch):
    """Capture every DataFrame of packed keys that `groupBy` is called on during a test."""
    captured_dfs, df_class = [], type(spark.range(0))

    def spy_group_by(df, *columns, original_group_by=df_class.groupBy):
        if "entries" in df.columns:
            captured_dfs.append(df)
        return original_group_by(df, *columns)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    return captured_dfs


def test_shuffled_rows_scale_linearly_with_corpus_size(
    spark, monkeypatch, shuffled_packs
):
    monkeypatch.setattr(line_dedup, "SLICE_BYTES", 5_000)
    monkeypatch.setattr(line_dedup, "BIN_KEYS", 2_000)
    rng = random.Random(6)
    for n_texts in (200, 1000):
        dedup_lines(
            create_documents_df(
                spark, [random_sentence(rng, 100) for _ in range(n_texts)]
            )
        )
    small_count, large_count = (df.count() for df in shuffled_packs)
    assert large_count <= 6 * small_count


def test_multi_stage_shuffle_finds_all_duplicates(
    spark, monkeypatch, variants, shuffled_packs
):
    monkeypatch.setattr(line_dedup, "BIN_KEYS", 100)
    monkeypatch.setattr(line_dedup, "MAX_BIN_KEYS", 400)
    monkeypatch.setattr(line_dedup, "MAX_WAYS", 3)
    monkeypatch.setattr(line_keys, "PACK_KEYS", 7)
    texts, expected = variants
    assert (
        dict(values(dedup_lines(create_documents_df(spark, texts)), "doc_id", "text"))
        == expected
    )
    assert [df.select("bin").distinct().count() for df in shuffled_packs] == [3, 9, 27]


def test_shuffle_files_are_deleted_after_materialization(spark):
    def list_shuffle_files():
        env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
        local_dirs = env.blockManager().diskBlockManager().localDirsString()
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    with releasing_shuffles(spark):
        materialized = materialize(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= files_before
    assert materialized.rows.count() == 1000
    assert spark.conf.getAll == conf_before


def test_removes_boilerplate_with_varying_numbers_but_keeps_numeric_lines(spark):
    bodies = [f"chapter {n}\n{n} {2 * n} {3 * n} {5 * n} tons" for n in range(1, 41)]
    texts = [
        f"{text}\n© {1990 + n} Acme, all rights reserved."
        for n, text in enumerate(bodies)
    ]
    actual = values(dedup_lines(create_documents_df(spark, texts)), "doc_id", "text")
    assert dict(actual) == dict(enumerate([texts[0], *bodies[1:]]))


def get_blocking_keys(line, min_similarity, frequencies):
    return frozenset(
        line_dedup._keys(pa.array([line]), frequencies, min_similarity)[0].tolist()
    )


def compute_frequencies(spark, texts):
    docs = create_documents_df(spark, texts).toDF("doc", "text")
    return line_dedup._log_word_frequencies(line_dedup._write_signatures(docs, 0.8))


def test_word_frequencies_count_every_occurrence(spark):
    texts = [
        None,
        "",
        *["often\nOften"] * 30_000,
        "early " * 1000 + "late " * 100,
        "once",
    ]
    counts = {"often": 60_000, "early": 1000, "late": 100, "once": 1}
    buckets = (
        line_dedup._normalise_lines(pa.array(list(counts))).hashes()
        % line_keys.WORD_HASH_BUCKETS
    )
    expected = np.zeros(line_keys.WORD_HASH_BUCKETS, np.uint8)
    expected[buckets] = 2 * np.log2(1 + np.array(list(counts.values())))
    assert np.array_equal(compute_frequencies(spark, texts), expected)


def test_numeric_lines_do_not_share_blocking_keys(spark):
    lines = [f"{n} {2 * n} {3 * n} {5 * n} tons" for n in range(1, 501)]
    frequencies = compute_frequencies(spark, lines)
    keys = [key for line in lines for key in get_blocking_keys(line, 0.8, frequencies)]
    assert len(set(keys)) == len(keys) >= 500


@pytest.mark.parametrize("percent", [0, 30, 50, 60, 67, 75, 80, 90])
def test_similar_lines_always_share_a_blocking_key(percent):
    frequencies = np.random.default_rng(5).integers(
        0, 40, line_keys.WORD_HASH_BUCKETS, np.uint8
    )
    rng = random.Random(percent)
    lines = [
        tuple(random_sentence(rng, n_words).lower()[:-1].split())
        for n_words in (1, 3, 4, 8, 12, 20)
    ]
    for _ in range(150):
        line = rng.choice(lines)
        index = rng.randint(0, len(line))
        inserted = rng.choices(["ka", "lo", "mi"], k=rng.randint(0, 1))
        lines.append(
            (*line[:index], *inserted, *line[index + rng.randint(0, 1) :]) or line
        )
    keys = {
        line: get_blocking_keys(" ".join(line), percent / 100, frequencies)
        for line in lines
    }
    for left, right in combinations(keys, 2):
        if keys[left].isdisjoint(keys[right]):
            threshold = (100 - percent) * max(len(left), len(right))
            assert 100 * brute_force.edit_distance(left, right) > threshold


def test_removes_lines_only_within_edit_distance_threshold(spark):
    texts, expected = [], []
    for length in (5, 6, 9, 10, 14, 15, 25, 60, 1500):
        for n_edits in (1, length // 5, length // 5 + 1):
            for edit_op in ("replace", "delete", "insert"):
                words = [f"w{len(texts)}x{index}" for index in range(length)]
                edited = words[:]
                edited[: 4 * n_edits : 4] = [
                    "other" if edit_op == "replace" else ""
                ] * n_edits
                pair = [" ".join(words), " ".join(edited)][
                    :: -1 if edit_op == "insert" else 1
                ]
                texts += pair
                expected += [pair[0], "" if 5 * n_edits <= length else pair[1]]
    actual = values(dedup_lines(create_documents_df(spark, texts)), "doc_id", "text")
    assert dict(actual) == dict(enumerate(expected))


def test_keeps_first_occurrence_by_doc_id_and_line_number(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COPIES_PER_SALT", 1)
    expected_by_row = {
        (3, "Home | About\nthird\n\n---"): ("third\n\n---", 2, [0]),
        (1, "home, about!\n---\nfirst\nFIRST"): ("home, about!\n---\nfirst", 3, [3]),
        (None, "“ＨＯＭＥ” about\nnameless"): ("nameless", 2, [0]),
        (3, "First."): ("", 1, [0]),
        (4, "about home"): ("about home", 1, []),
        (5, None): (None, 0, []),
    }
    docs = spark.createDataFrame(
        [*expected_by_row, *expected_by_row], DOCUMENTS_SCHEMA
    ).coalesce(2)
    actual = values(dedup_lines(docs), "text", "n_lines", "removed_lines")
    assert actual == sorted([*expected_by_row.values()] * 2, key=repr)
