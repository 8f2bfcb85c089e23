"""Quality filtering by content ratio, with lines labelled by a conditional random field (CRF)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.llm.arrays import (
    CONTINUATION,
    TextArray,
    sizes_to_offsets,
    byte_class,
    count_by_row,
    distinct_by_row,
    to_list_array,
    owners,
    concat_ranges,
    factorize_windows,
)
from relist.llm.batches import apply_kernel
from relist.llm.crf import LinearChainCRF
from relist.llm.frames import Corpus, sample_labelled_docs, remove_lines

# Initial weights for the line features, which each lie in [0, 1]. Positive weights favour content.
PRIOR_WEIGHTS = {
    "constant": 0.5,
    "length": 3.0,
    "ends_sentence": 1.0,
    "symbols": -12.0,
    "capitals": -6.0,
    "digits": -5.0,
    "exclamations": -6.0,
    "wordless_tokens": -6.0,
    "reused_words": -1.0,
    "stutter": -6.0,
    "in_repeated_window": -2.0,
    "repeats_a_line": -2.0,
}

# The transition weights reflect that adjacent lines tend to have the same label.
PRIOR = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

WINDOW_WORDS = 3

# Lines per training sequence, built from runs of up to `RUN_LINES` lines from the same document.
SEQUENCE_LINES = 16
RUN_LINES = 4

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CAPITALS = byte_class(rb"[A-Z]")
_DIGITS = byte_class(rb"[0-9]")
_EXCLAMATION = byte_class(rb"!")
_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\xC3-\xE1\xE3-\xED]")
_SENTENCE_END = np.frombuffer(byte_class(rb"""[.!?"')]"""), bool)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5_000,
    max_lines: int = 32_000,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LinearChainCRF:
    """Train the line classifier on up to `max_lines` lines from `max_examples` labelled documents.

    Labels are per document, so lines inherit them: content for a good document (1) and boilerplate
    for a bad one (0). Short runs of lines are shuffled into mixed sequences to mimic a real page.
    Null labels and labels with no matching document are ignored. Returns `PRIOR` unless the sample
    contains both classes.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    lines = (
        apply_kernel(
            sample, _extract_line_features, "lines array<array<double>>", F.col("text")
        )
        .selectExpr(
            "label", "xxhash64(text) AS doc", "posexplode(lines) AS (number, features)"
        )
        .orderBy(F.expr(f"xxhash64(doc, number div {RUN_LINES})"), "doc", "number")
        .limit(max_lines)
        .toArrow()
    )
    lines = lines.slice(0, len(lines) - len(lines) % SEQUENCE_LINES)
    is_content = lines["label"].to_numpy().reshape(-1, SEQUENCE_LINES)
    if is_content.all() or not is_content.any():
        return PRIOR
    features = pc.list_flatten(lines["features"]).to_numpy()
    return PRIOR.fitted(features.reshape(*is_content.shape, -1), is_content)


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, boilerplate line numbers and a `kept` flag to each document.

    Words are split on ASCII whitespace and lines on "\\n". The counts are `n_words`, `word_chars`
    (code points in words), `n_symbols` (any of #*$%&|<>), `n_dup_lines` (non-blank lines that
    duplicate an earlier one) and `n_repeat_words` (words in a repeated 3-word window).
    `base_failed` is true below `min_words` words or above `max_repeat_percent` repeated words.

    Non-blank lines are labelled by Viterbi decoding. `boilerplate_lines` holds the zero-based
    indices of the rejected lines, `content` is the text without them, and `content_share` is the
    fraction of words remaining. A document is kept if that fraction is at least
    `min_content_share` and the base rules pass.

    All counts are 0 for null and empty texts. Long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and empty input returns an empty result. Other
    columns pass through unless an output column overwrites them.
    """
    corpus = Corpus(docs)
    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema = f"{count_fields}, content_share double, boilerplate_lines array<int>"
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    evaluated = (
        apply_kernel(
            corpus.rows,
            partial(_compute_quality_metrics, model=model),
            schema,
            corpus.text(text_col),
        )
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
        .withColumn("content", remove_lines(corpus.name(text_col), "boilerplate_lines"))
    )
    result_cols = (
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
        "content",
    )
    return corpus.restore(evaluated, *COUNT_COLUMNS, *result_cols)


class _LineStats:
    """Per-line statistics for a batch of texts."""

    def __init__(self, column: pa.Array) -> None:
        lines = pc.split_pattern(column.fill_null(""), "\n")
        self.bounds = lines.offsets.to_numpy().astype(np.int64)
        self.texts = TextArray.of(lines.flatten())
        self.words = self.texts.words()
        self.codes, self.vocabulary = self.words.coded()

        self.n_words = np.diff(self.words.bounds)
        self.worded = np.flatnonzero(self.n_words)
        self.worded_bounds = np.searchsorted(self.worded, self.bounds)
        word_bytes = np.diff(
            sizes_to_offsets(self.words.ends - self.words.starts)[self.words.bounds]
        )
        self.word_chars = word_bytes - self.texts.count(CONTINUATION)
        self.n_symbols = self.texts.count(_SYMBOLS)
        self.n_repeat_words = count_by_row(
            self._in_repeated_window(), self.words.bounds
        )

        line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
        self.is_duplicate = self.n_words > 0
        _, first_indices = np.unique(
            owners(self.bounds) << 32 | line_codes, return_index=True
        )
        self.is_duplicate[first_indices] = False

    def by_text(self, counts: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(counts)[self.bounds])

    def _in_repeated_window(self) -> np.ndarray:
        offsets = self.words.bounds[self.bounds]
        n_windows = np.maximum(np.diff(offsets) - WINDOW_WORDS + 1, 0)
        starts = concat_ranges(offsets[:-1], n_windows)
        windows = factorize_windows(
            self.codes, starts, WINDOW_WORDS, owners(sizes_to_offsets(n_windows))
        )
        repeated_starts = starts[np.bincount(windows)[windows] > 1]
        is_covered = np.zeros(len(self.codes), bool)
        is_covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
        return is_covered

    def features(self) -> np.ndarray:
        """Return one feature row per non-blank line, with columns in `PRIOR_WEIGHTS` order."""
        offsets = self.words.bounds
        n_words = np.maximum(self.n_words, 1)
        n_chars = np.maximum(self.word_chars, 1)
        n_distinct = np.diff(
            distinct_by_row(owners(offsets), self.codes, len(n_words))[1]
        )
        is_non_alnum = TextArray.of(self.vocabulary).count(_ALPHANUMERIC) == 0
        repeats_previous = self.codes == np.roll(self.codes, 1)
        repeats_previous[offsets[self.worded]] = False
        last_byte = np.zeros(len(n_words), np.uint8)
        line_ends = self.words.ends[offsets[self.worded + 1] - 1]
        last_byte[self.worded] = np.frombuffer(self.texts.raw, np.uint8)[line_ends - 1]
        values = {
            "constant": np.ones(len(n_words)),
            "length": np.minimum(np.log(n_words) / np.log(50), 1),
            "ends_sentence": _SENTENCE_END[last_byte],
            "symbols": self.n_symbols / n_chars,
            "capitals": self.texts.count(_CAPITALS) / n_chars,
            "digits": self.texts.count(_DIGITS) / n_chars,
            "exclamations": self.texts.count(_EXCLAMATION) / n_chars,
            "wordless_tokens": count_by_row(is_non_alnum[self.codes], offsets)
            / n_words,
            "reused_words": 1 - n_distinct / n_words,
            "stutter": count_by_row(repeats_previous, offsets) / n_words,
            "in_repeated_window": self.n_repeat_words / n_words,
            "repeats_a_line": self.is_duplicate,
        }
        return np.column_stack([values[name] for name in PRIOR_WEIGHTS])[self.worded]


def _extract_line_features(column: pa.Array) -> dict[str, pa.Array]:
    lines = _LineStats(column)
    features = lines.features()
    rows = to_list_array(
        features.ravel(), np.arange(len(features) + 1) * len(PRIOR_WEIGHTS)
    )
    return {"lines": to_list_array(rows, lines.worded_bounds)}


def _compute_quality_metrics(column: pa.Array, model: LinearChainCRF) -> dict:
    lines = _LineStats(column)
    rejected = lines.worded[~model.viterbi(lines.features(), lines.worded_bounds)]
    content_words = lines.n_words.copy()
    content_words[rejected] = 0
    n_words = lines.by_text(lines.n_words)
    line_numbers = rejected - lines.bounds[owners(lines.bounds)[rejected]]
    return {
        "n_words": n_words,
        "word_chars": lines.by_text(lines.word_chars),
        "n_symbols": lines.by_text(lines.n_symbols),
        "n_dup_lines": lines.by_text(lines.is_duplicate),
        "n_repeat_words": lines.by_text(lines.n_repeat_words),
        "content_share": lines.by_text(content_words) / np.maximum(n_words, 1),
        "boilerplate_lines": to_list_array(
            line_numbers, np.searchsorted(rejected, lines.bounds)
        ),
    }
