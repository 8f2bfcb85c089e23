"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The benchmark is indexed
and broadcast, so the corpus is scanned without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.llm.arrays import (
    CONTINUATION,
    TextArray,
    WordArray,
    byte_class,
    count_by_row,
    distinct_by_row,
    to_list_array,
    owners,
    concat_ranges,
    find_runs,
    splitmix64,
    slice_by_size,
    factorize_windows,
)
from relist.llm.batches import apply_kernel
from relist.llm.frames import Corpus, apply_broadcast_index

# Words per scan segment. Each segment has its own cursor, and all cursors advance together.
LANE_WORDS = 256

# Number of (position, pattern) pairs compared per batch.
COMPARISON_BATCH_SIZE = 1_000_000

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, n_words: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_index_bytes: int = 16 * 1024**2,
    text_col: str = "text",
) -> DataFrame:
    """Find benchmark overlap, adding `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated`.

    `benchmark` must have `item_id` and `text` columns. A-Z is lowercased, and words are runs of
    ASCII letters, digits and non-ASCII characters. A window is an n-gram of `window_words` words
    from an item, or the whole item if it is shorter. A document word is a hit if it falls within a
    matching window. `item_ids` holds the matched ids as sorted strings. `spans` holds the maximal
    runs of hits as [`start`, `end`) ranges in code points.

    If the benchmark's measured size exceeds `max_index_bytes`, the search runs in multiple passes.

    Null and empty texts in either input have no words, and long texts are searched in full. Items
    with a null id produce hits but aren't listed, and duplicate items count once. Duplicate rows
    are preserved, an empty benchmark matches nothing, and an empty corpus produces empty output.
    Other columns pass through unless an output column overwrites them.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    corpus, bench = Corpus(docs), Corpus(benchmark)
    items = bench.rows.select(bench.text("item_id"), bench.text("text")).toDF(
        "item_id", "text"
    )
    df = corpus.rows.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(_SPANS_SCHEMA),
        }
    )

    def search_index(df: DataFrame, index: Broadcast) -> DataFrame:
        searched_df = apply_kernel(
            df,
            lambda texts, spans: index.value.search(texts, spans),
            f"n_words long, n_hit long, found array<string>, spans {_SPANS_SCHEMA}",
            corpus.text(text_col),
            F.col("spans"),
        )
        item_ids = F.sort_array(F.array_union("item_ids", F.array_compact("found")))
        return searched_df.withColumn("item_ids", item_ids).drop("found")

    build_index = partial(BenchmarkIndex, window_words=window_words)
    result_df = apply_broadcast_index(
        df, items, max_index_bytes, build_index, search_index
    )
    result_df = result_df.withColumn("contaminated", F.col("n_hit") > 0)
    return corpus.restore(
        result_df, "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


class WuManber:
    """Matches distinct patterns of the same `length`, located at `starts` in `symbols`."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.length = length
        self._symbols = symbols
        self._starts = starts
        self._block = min(3, 1 + length // 4)
        self._slots = 1 << min(26, (16 * len(starts) * length).bit_length())
        # Shift table: maps the block ending at a cursor to how far it can skip with no missed match.
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(self._slots, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slot(symbols, starts + length - 1 - shift)] = shift
        keys = self._bucket(symbols, starts)
        self._patterns = np.argsort(keys)
        self._keys = keys[self._patterns]

    def _slot(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block ending at each position in `ends`."""
        hashes = np.zeros(len(ends), np.int64)
        for i in range(self._block):
            hashes = (hashes << 21) + symbols[ends - i]
        return splitmix64(hashes) & self._slots - 1

    def _bucket(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's bucket key: its suffix hash, refined by its prefix hash."""
        suffix_hash = self._slot(symbols, starts + self.length - 1)
        return suffix_hash << 32 | self._slot(symbols, starts + self._block - 1)

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table can't rule out."""
        cursor = np.arange(self.length - 1, len(text), LANE_WORDS)
        limit = np.minimum(cursor + LANE_WORDS, len(text))
        candidate_ends = [cursor[:0]]
        while len(cursor):
            shift = self._shifts[self._slot(text, cursor)]
            candidate_ends.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            cursor, limit = cursor[cursor < limit], limit[cursor < limit]
        return np.concatenate(candidate_ends) - self.length + 1

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return all matches in `text` as a (2, n) array of start positions and pattern indices."""
        candidates = self.stops(text)
        keys = self._bucket(text, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = [np.empty((2, 0), np.int64)]
        for batch in slice_by_size(bucket_sizes, COMPARISON_BATCH_SIZE):
            positions = np.repeat(candidates[batch], bucket_sizes[batch])
            patterns = self._patterns[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            for i in range(self.length):
                is_match = (
                    text[positions + i] == self._symbols[self._starts[patterns] + i]
                )
                positions = positions[is_match]
                patterns = patterns[is_match]
            matches.append(np.stack((positions, patterns)))
        return np.concatenate(matches, axis=1)


class BenchmarkIndex:
    """One searcher per window length, each with an inverted index from patterns to items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].combine_chunks()
        words = _words(TextArray.of(items["text"].combine_chunks()))
        symbols, vocabulary = words.coded()
        self._symbol_of = {
            word: code for code, word in enumerate(np.asarray(vocabulary))
        }
        self._searchers = []
        lengths = np.minimum(np.diff(words.bounds), window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            n_windows = np.diff(words.bounds)[item_idx] - length + 1
            starts = concat_ranges(words.bounds[item_idx], n_windows)
            patterns = factorize_windows(symbols, starts, length)
            first_idx = np.unique(patterns, return_index=True)[1]
            postings = distinct_by_row(
                patterns, np.repeat(item_idx, n_windows), len(first_idx)
            )
            self._searchers.append(
                (WuManber(symbols, starts[first_idx], length), *postings)
            )

    def search(self, column: pa.Array, previous_spans: pa.Array) -> dict:
        """Search a batch of texts and merge the matches with the spans from previous passes."""
        texts = TextArray.of(column)
        words = _words(texts)
        codes, vocabulary = words.coded()
        vocab_symbols = (
            self._symbol_of.get(word, -1) for word in np.asarray(vocabulary)
        )
        symbols = np.fromiter(vocab_symbols, np.int32)[codes]

        is_hit = np.zeros(len(symbols), bool)
        flat_spans = previous_spans.flatten()
        word_offsets = np.repeat(
            words.bounds[:-1], pc.list_value_length(previous_spans)
        )
        first_words = word_offsets + flat_spans.field("first_word").to_numpy()
        is_hit[concat_ranges(first_words, flat_spans.field("n_words").to_numpy())] = (
            True
        )

        items = np.empty(0, np.int64)
        offsets = np.zeros(len(column) + 1, np.int64)
        for searcher, postings, posting_offsets in self._searchers:
            positions, patterns = searcher.search(symbols)
            doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
            in_doc = positions + searcher.length <= words.bounds[doc_idx + 1]
            for i in range(searcher.length):
                is_hit[positions[in_doc] + i] = True
            patterns, doc_offsets = distinct_by_row(
                doc_idx[in_doc], patterns[in_doc], len(column)
            )
            doc_idx = owners(doc_offsets)
            n_items = posting_offsets[patterns + 1] - posting_offsets[patterns]
            for batch in slice_by_size(n_items, COMPARISON_BATCH_SIZE):
                matched = postings[
                    concat_ranges(posting_offsets[patterns[batch]], n_items[batch])
                ]
                row_ids = np.append(
                    owners(offsets), np.repeat(doc_idx[batch], n_items[batch])
                )
                items, offsets = distinct_by_row(
                    row_ids, np.append(items, matched), len(column)
                )
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": count_by_row(is_hit, words.bounds),
            "found": to_list_array(self._item_ids.take(items), offsets),
            "spans": _build_spans(texts, words, is_hit),
        }


def _words(texts: TextArray) -> WordArray:
    return texts.lower_ascii().words(_WORD_BYTES)


def _build_spans(texts: TextArray, words: WordArray, is_hit: np.ndarray) -> pa.Array:
    run_starts, run_ends, offsets = find_runs(is_hit, words.bounds)
    doc_idx = owners(offsets)
    continuations = np.flatnonzero(texts.flags(CONTINUATION))

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    doc_starts = to_code_point_offsets(texts.bounds[doc_idx])
    spans = {
        "start": to_code_point_offsets(words.starts[run_starts]) - doc_starts,
        "end": to_code_point_offsets(words.ends[run_ends - 1]) - doc_starts,
        "first_word": run_starts - words.bounds[doc_idx],
        "n_words": run_ends - run_starts,
    }
    return to_list_array(pa.record_batch(spans).to_struct_array(), offsets)
