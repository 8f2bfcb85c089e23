"""Test that encoding, decoding and token counts match the `tokenizers` library."""

import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from relist.llm import bpe, frames, merges
from relist.llm.arrays import TextArray, sizes_to_offsets
from relist.llm.merges import MergeTable
from relist.llm.queries import TOKENIZER_FILE
from relist.llm.token_counts import count_tokens
from relist.llm.tokenizer import Tokenizer
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    random_texts,
    create_documents_df,
    random_sentence,
)
from tests.support.compare import values

TEXT_FRAGMENTS = [
    *"aaeethnsSTld '''  \n\t.,!?<|>-07éÉßÿ×İΣ\u0301\u0338\u00a0\u2003\u3000\u0085\x1f汉😀",
    *("<|endoftext|>", "<|startoftext|>", "ing", "the ", "'ll", "\u1100", "\u1161"),
]


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_reference_on_random_texts(family):
    tokenizer, library = family
    latin_texts = [f"a{chr(code)}b {chr(code)}" for code in range(0x250)]
    texts = [*EDGE_CASE_TEXTS, *random_texts(1, 4000, TEXT_FRAGMENTS), *latin_texts]
    column = TextArray.of(pa.array(texts))
    encoding = tokenizer.encode(column)
    offsets = encoding.before(column.bounds)
    expected = [reference_token_ids(library, text) for text in texts]
    assert [
        encoding.ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected
    decoded = library.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.decode(encoding.ids, offsets) == decoded


def naive_bpe_merge(word, ranks, n_symbols):
    word = list(word)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, index = min(candidates)
        word[index : index + 2] = [n_symbols + rank]
    return word


@pytest.mark.parametrize("seed", range(12))
def test_random_merge_tables_match_naive_bpe(monkeypatch, seed):
    """Random merges over a two-symbol alphabet produce many ties and unreachable tokens."""
    monkeypatch.setattr(merges, "LONGEST_IN_STEP", 7)
    rng = random.Random(seed)
    ranks = {}
    vocab = ["a", "b"]
    while len(ranks) < 14:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged_token := vocab[left] + vocab[right]) not in vocab and len(
            merged_token
        ) < 7:
            ranks[left, right] = len(ranks)
            vocab.append(merged_token)
    table = MergeTable(*np.array(list(ranks)).T, np.arange(2, 16), 16)
    words = [word for length in range(1, 11) for word in product((0, 1), repeat=length)]
    offsets = sizes_to_offsets([len(word) for word in words])
    tokens = table.encode(np.concatenate(words), offsets).tolist()
    actual = [
        [token for token in tokens[start:end] if token >= 0]
        for start, end in pairwise(offsets)
    ]
    assert actual == [naive_bpe_merge(word, ranks, 2) for word in words]


def test_exact_merge_runs_only_for_words_that_fail_validation(tokenizer, monkeypatch):
    merged_word_counts = []
    original_merge = MergeTable._merge_in_step

    def merge_spy(self, symbols, word_ids):
        merged_word_counts.append(len(set(word_ids)))
        return original_merge(self, symbols, word_ids)

    monkeypatch.setattr(MergeTable, "_merge_in_step", merge_spy)
    rare_text = random_sentence(random.Random(0), 300)
    for text in ("the quick brown fox jumps", rare_text):
        tokenizer.encode(TextArray.of(pa.array([text])))
    assert (
        merged_word_counts[0] == 0 < merged_word_counts[1] < len(set(rare_text.split()))
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_on_spark(spark, tokenizer, library, packed):
    encoded_df = bpe.encode(
        create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer, packed=packed
    )
    for row in bpe.decode(encoded_df, tokenizer).collect():
        expected = reference_token_ids(library, row.text)
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert (ids, row.n_tokens) == (expected, len(expected))
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_decode_skips_invalid_token_ids(spark, tokenizer, library):
    [cat_id] = reference_token_ids(library, "cat")
    rows = [
        ([None, -1, cat_id, 10**6], cat_id.to_bytes(4, "little") + b"\x01"),
        (None, None),
        ([], b""),
    ]
    df = spark.createDataFrame(rows, "listed array<long>, packed binary").coalesce(1)
    for name in df.columns:
        assert values(bpe.decode(df, tokenizer, ids_col=name), "decoded") == [
            "",
            "",
            "cat</w>",
        ]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text())
    Path(tmp_path, "other.json").write_text(json.dumps(spec | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="pre_tokenizer"):
        Tokenizer(str(tmp_path / "other.json"))


def test_chunked_token_count_matches_full_text_count(spark, family, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 50)
    tokenizer, library = family
    short_words_text = "ab cd " * 50
    long_word_text = "go on " + "abc" * 90 + " and on"
    texts = [
        short_words_text,
        short_words_text,
        long_word_text,
        *EDGE_CASE_TEXTS,
        *random_texts(2, 300, TEXT_FRAGMENTS, longest=120),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, texts), tokenizer, chunk_chars=20, overlap_chars=6
    )
    rows = collect_sorted(counts_df)
    assert [row.n_tokens for row in rows] == [
        len(reference_token_ids(library, text)) for text in texts
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    # The first text's chunks align on the first pass; the long word needs its overlaps widened twice.
    assert [row.n_chunks for row in rows[:3]] == [15, 15, 1]


def test_large_document_is_counted_in_multiple_chunks(spark, tokenizer, library):
    text = "😀a" * 20_000 + " " + random_sentence(random.Random(3), 40_000)
    row = count_tokens(create_documents_df(spark, [text]), tokenizer).first()
    assert row.n_tokens == len(reference_token_ids(library, text))
    assert row.n_chunks > 5
