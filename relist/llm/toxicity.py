"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is seeded with a short term list and learned from labelled documents in any language.
It contains whole words and stems, which match any longer word by prefix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relist.llm.arrays import (
    TextArray,
    byte_class,
    count_by_row,
    distinct_by_row,
    to_list_array,
    owners,
)
from relist.llm.batches import apply_kernel
from relist.llm.frames import Corpus, sample_labelled_docs
from relist.operators.keys import fits_broadcast, key_bytes_sql, listed
from relist.sources.folders import materialize

STEM_LENGTHS = range(4, 9)

# Longer words contribute only their stems, which bounds the lexicon's size.
LONGEST_TERM = 64

# A term's weight is a lower bound on the fraction of its occurrences that are toxic. Features are
# computed at each of these weight thresholds, and terms below the first are dropped.
TIERS = (0.5, 0.75, 0.9, 0.97)

# Training features use out-of-fold lexicons to avoid target leakage and match unseen text.
FOLDS = 5

# Minimum examples per label for the first fold to be held out for calibration.
MIN_CALIBRATION_EXAMPLES = 20

# Maximum distance in words from a second-person pronoun for a term to count as targeted.
NEARBY_WORDS = 4

# Common English insults. Each gets a prior of `SEED_PSEUDOCOUNT` toxic occurrences, which the
# labelled data can outweigh.
SEED_TERMS = (
    """asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot
idiots imbecile jerk liar loser losers moron morons pathetic scum scumbag stupid trash ugly useless
vile worthless""".split()
)
SEED_PSEUDOCOUNT = 20

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself yourselves you're u ur
du dich dir dein deine euch euer
tu toi ton ta tes vous votre vos
tú te ti tus usted ustedes vosotros""".split()

# Character substitutions used to evade filters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*#._-")
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#]+\pL|^[0-9@$]\pL{3}|^(\pL[._-]){3}"
_STRIP_CHARS = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"

_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_EXCLAMATIONS = byte_class(rb"[!?]")

# Weight of the raw score in the final score, used to break ties introduced by calibration.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon (`term`, `weight`), trees and calibration. Predicts `base_rate` without trees."""

    base_rate: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_terms: int = 20_000,
    seed_terms: Sequence[str] = SEED_TERMS,
    n_trees: int = 20,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, keeping the top `max_terms` terms.

    One fold is held out for calibration and the trees are trained on the rest. With too few
    examples, both steps use the full sample. Null labels and labels without a document are ignored,
    and duplicates count once. If only one label occurs, the model predicts it for every text; with
    no labels, it predicts 0.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    sample = materialize(
        sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS))),
        {
            "base_rate": "coalesce(avg(label), 0D)",
            "rarer": "least(count_if(fold = 0 AND label = 0), count_if(fold = 0 AND label = 1))",
        },
    )
    base_rate = sample.metrics["base_rate"]
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)

    *fold_lexicons, lexicon = _learn_lexicons(sample.rows, seed_terms, max_terms)
    fold_dfs = (
        _with_features(
            sample.rows.filter(F.col("fold") == fold), F.col("text"), fold_lexicon
        )
        for fold, fold_lexicon in enumerate(fold_lexicons)
    )
    # Use a single sorted partition to make training deterministic; the sample size is bounded.
    examples_df = reduce(DataFrame.union, fold_dfs).select("label", "fold", "features")
    examples_df = (
        materialize(examples_df)
        .rows.coalesce(1)
        .sortWithinPartitions("features", "label")
    )
    train_df = calibration_df = examples_df
    if sample.metrics["rarer"] >= MIN_CALIBRATION_EXAMPLES:
        train_df = examples_df.filter("fold > 0")
        calibration_df = examples_df.filter("fold = 0")

    booster = GBTClassifier(
        maxIter=n_trees, maxDepth=3, stepSize=0.3, maxBins=64, seed=0
    )
    # Set a minimum leaf size to avoid overfitting to label noise.
    trees = booster.setMinInstancesPerNode(max(3, math.isqrt(sample.count) // 2)).fit(
        train_df
    )
    calibration = IsotonicRegression(featuresCol="raw").fit(
        _with_raw_score(calibration_df, trees)
    )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and an `is_toxic` flag for `score >= threshold`.

    Scores depend only on the text, so identical texts get identical scores. Null and empty texts
    are scored as having no words, and long texts are not truncated. Duplicate rows are preserved,
    and empty input returns an empty result. Other columns pass through unless an output column
    overwrites them.
    """
    corpus = Corpus(docs)
    if model.trees is None:
        scored_df = corpus.rows.withColumn("score", F.lit(model.base_rate))
    else:
        features_df = _with_features(corpus.rows, corpus.text(text_col), model.lexicon)
        score = (1 - _TIE_BREAK) * F.col("prediction") + _TIE_BREAK * F.col("raw")
        calibrated_df = model.calibration.transform(
            _with_raw_score(features_df, model.trees)
        )
        scored_df = calibrated_df.withColumn("score", F.least(score, F.lit(1.0)))
    classified_df = scored_df.withColumn("is_toxic", F.col("score") >= threshold)
    return corpus.restore(classified_df, "score", "is_toxic")


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array("probability")[1].alias("raw")
    return trees.transform(df).select(*df.columns, raw_score)


def _with_features(df: DataFrame, text: Column, lexicon: pa.Table) -> DataFrame:
    df = apply_kernel(
        df,
        partial(_build_feature_vectors, lexicon=lexicon),
        "features array<double>",
        text,
    )
    return df.withColumn("features", array_to_vector("features"))


def _learn_lexicons(
    sample_df: DataFrame, seed_terms: Sequence[str], max_terms: int
) -> list[pa.Table]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from the full sample.

    Each distinct word in a document counts as one occurrence.
    """
    stem_exprs = (
        f"if(length(word) > {n}, concat(left(word, {n}), ' '), NULL)"
        for n in STEM_LENGTHS
    )
    terms_sql = ", ".join(
        [f"if(length(word) <= {LONGEST_TERM}, word, NULL)", *stem_exprs]
    )
    held_out_folds = range(FOLDS + 1)
    seeds_df = listed(sample_df.sparkSession, "term", seed_terms)
    occurrences_df = (
        apply_kernel(sample_df, _distinct_words, "words array<string>", F.col("text"))
        .selectExpr("label", "fold", "explode(words) AS word")
        .selectExpr("label", "fold", f"explode(array({terms_sql})) AS term")
        .filter("term != ''")
        .union(
            seeds_df.selectExpr(
                "1", "-1", f"explode(array_repeat(term, {SEED_PSEUDOCOUNT}))"
            )
        )
    )
    # With n occurrences the weight is at most n / (n + 4), so rarer terms can't reach `TIERS[0]`.
    min_count = 4 * TIERS[0] / (1 - TIERS[0])
    frequent_terms = (
        occurrences_df.filter("label = 1")
        .groupBy("term")
        .count()
        .filter(F.col("count") >= min_count)
    )
    frequent_terms = materialize(
        frequent_terms.select("term"), {"bytes": key_bytes_sql(["term"])}
    )
    if fits_broadcast(frequent_terms.metrics["bytes"]):
        occurrences_df = occurrences_df.join(
            F.broadcast(frequent_terms.rows), "term", "left_semi"
        )
    weights = (
        occurrences_df.groupBy("term")
        .agg(F.array(*map(_out_of_fold_weight, held_out_folds)).alias("weights"))
        .filter(F.array_max("weights") >= TIERS[0])
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weight_columns = (
        pc.list_element(weights["weights"], fold) for fold in held_out_folds
    )
    return [
        pa.table({"term": weights["term"], "weight": column})
        for column in weight_columns
    ]


def _out_of_fold_weight(fold: int) -> Column:
    """Return the Wilson score lower bound (z = 2) on the toxic fraction, excluding `fold`."""
    n_total = F.count_if(F.col("fold") != fold)
    n_toxic = F.count_if((F.col("fold") != fold) & (F.col("label") == 1))
    margin = 2 * F.sqrt(
        n_toxic * (n_total - n_toxic) / F.greatest(n_total, F.lit(1)) + 1
    )
    return (n_toxic + 2 - margin) / (n_total + 4)


class _Tokens:
    """Whitespace-delimited tokens, dictionary-encoded as `codes`.

    Stores a normalized word, an all-caps flag and an obfuscation flag for each distinct token.
    """

    def __init__(self, texts: TextArray) -> None:
        tokens = texts.words()
        self.bounds = tokens.bounds
        self.codes, distinct_tokens = tokens.coded()
        stripped = pc.utf8_trim(distinct_tokens.cast(pa.string()), _STRIP_CHARS)
        is_single_char = np.asarray(pc.utf8_length(stripped)) == 1
        self.is_shouted = np.asarray(pc.utf8_is_upper(stripped)) & ~is_single_char
        words = pc.utf8_lower(stripped)
        non_alpha_indices = np.flatnonzero(~np.asarray(pc.utf8_is_alpha(words)))
        self.is_disguised = np.zeros(len(words), bool)
        self.is_disguised[non_alpha_indices] = pc.match_substring_regex(
            words.take(non_alpha_indices), _OBFUSCATION_PATTERN
        )
        deobfuscated = [
            word.as_py().translate(_LEETSPEAK_TABLE)
            for word in words.filter(self.is_disguised)
        ]
        self.words = pc.replace_with_mask(
            words, self.is_disguised, pa.array(deobfuscated, pa.string())
        )

    def weights(self, lexicon: pa.Table) -> np.ndarray:
        """Return each distinct token's maximum weight across whole-word and stem matches."""
        # Stems are marked with a trailing space, which cannot occur in a word.
        is_stem = pc.ends_with(lexicon["term"], " ")
        stems = lexicon.filter(is_stem)
        whole_words = lexicon.filter(pc.invert(is_stem))

        def lookup_weights(keys: pa.Array, terms: pa.Table) -> np.ndarray:
            indices = pc.index_in(
                keys, pc.utf8_rtrim(terms["term"], " ").cast(pa.string())
            )
            return terms["weight"].take(indices).fill_null(0).to_numpy()

        max_weights = lookup_weights(self.words, whole_words)
        lengths = np.asarray(pc.utf8_length(self.words))
        for length in STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(self.words, 0, length)
            max_weights = np.maximum(
                max_weights, lookup_weights(prefixes, stems) * (lengths > length)
            )
        return max_weights


def _distinct_words(column: pa.Array) -> dict[str, pa.Array]:
    tokens = _Tokens(TextArray.of(column))
    words = tokens.words.dictionary_encode()
    codes = words.indices.to_numpy()[tokens.codes]
    distinct_codes, bounds = distinct_by_row(owners(tokens.bounds), codes, len(column))
    return {"words": to_list_array(words.dictionary.take(distinct_codes), bounds)}


def dense_features(column: pa.Array, lexicon: pa.Table) -> dict[str, np.ndarray]:
    """Compute the classifier's input features for each text, keyed by feature name."""
    texts = TextArray.of(column)
    tokens = _Tokens(texts)
    codes, bounds = tokens.codes, tokens.bounds
    n_words = np.maximum(np.diff(bounds), 1)
    n_bytes = np.maximum(np.diff(texts.bounds), 1)
    weights = tokens.weights(lexicon)
    hits = np.flatnonzero((weights >= TIERS[0])[codes])
    hit_rows = np.searchsorted(bounds, hits, "right") - 1
    hit_bounds = np.searchsorted(hits, bounds)
    distinct_codes, distinct_bounds = distinct_by_row(
        hit_rows, codes[hits], len(column)
    )

    features = {"length": np.log(n_words), "strongest_term": np.zeros(len(column))}
    np.maximum.at(features["strongest_term"], hit_rows, weights[codes[hits]])
    for tier in TIERS:
        n_hits = count_by_row(weights[codes[hits]] >= tier, hit_bounds)
        features[f"density_{tier}"] = n_hits / n_words
        features[f"variety_{tier}"] = count_by_row(
            weights[distinct_codes] >= tier, distinct_bounds
        )

    is_pronoun = np.asarray(pc.is_in(tokens.words, pa.array(SECOND_PERSON)))[codes]
    pronoun_indices = np.flatnonzero(is_pronoun)
    window_starts = np.maximum(hits - NEARBY_WORDS, bounds[hit_rows])
    window_ends = np.minimum(hits + NEARBY_WORDS + 1, bounds[hit_rows + 1])
    is_targeted = np.searchsorted(pronoun_indices, window_ends) > np.searchsorted(
        pronoun_indices, window_starts
    )
    return features | {
        "second_person": count_by_row(is_pronoun, bounds) / n_words,
        "aimed_terms": count_by_row(is_targeted, hit_bounds)
        / np.maximum(np.diff(hit_bounds), 1),
        "capitals": count_by_row(tokens.is_shouted[codes], bounds) / n_words,
        "punctuation": texts.count(_PUNCTUATION) / n_bytes,
        "exclamations": texts.count(_EXCLAMATIONS) / n_words,
        "disguised_words": count_by_row(tokens.is_disguised[codes], bounds) / n_words,
        "disguised_terms": count_by_row(tokens.is_disguised[codes[hits]], hit_bounds)
        / n_words,
    }


def _build_feature_vectors(column: pa.Array, lexicon: pa.Table) -> dict[str, pa.Array]:
    matrix = np.column_stack(list(dense_features(column, lexicon).values()))
    return {
        "features": to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )
    }
