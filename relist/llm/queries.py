"""Queries that run each operator with production settings on a directory of standard tables.

Each query takes (spark, data_dir). Large outputs, such as token ids, are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.llm import bpe
from relist.llm.decontamination import find_contamination
from relist.llm.frames import read_repartitioned
from relist.llm.line_dedup import dedup_lines
from relist.llm.near_dedup import find_near_duplicate_groups
from relist.llm.pii import RECOGNIZERS, detect_pii
from relist.llm.quality import fit_line_model, evaluate_quality
from relist.llm.sharding import assign_shards
from relist.llm.token_counts import count_tokens
from relist.llm.tokenizer import Tokenizer
from relist.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from relist.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from relist.queries.rehearsal import get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
N_SHARDS = 24
WINDOW_WORDS = 10
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, get_table_path(data_dir, "documents"), "doc_id")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from toxicity training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    return fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out()))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir).select("doc_id", "text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = dedup_lines(_read_texts(spark, data_dir))
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(_read_texts(spark, data_dir), load_default_tokenizer())
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards contiguous by id and balanced by bytes.

    Changing the shard count moves every boundary, so `grown_shard` is always null.
    """
    return assign_shards(_read_texts(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and whether it is kept."""
    docs = _read_texts(spark, data_dir)
    model = fit_line_model(docs, read(spark, data_dir, "labels"))
    return evaluate_quality(docs, model).drop("text", "content")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity score, prediction and holdout flag."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL rule applied to each page. Pages with no matching rule are allowed."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def tokenize_round_trip(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, digests of the ids and decoded text, and packed `token_ids`."""
    return bpe.encode(
        docs, load_default_tokenizer(), packed=True, and_decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests from an encode/decode round trip."""
    return tokenize_round_trip(_read_texts(spark, data_dir)).drop("token_ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and a digest of the matched item ids."""
    benchmark = read(spark, data_dir, "benchmark")
    overlap = find_contamination(
        _read_texts(spark, data_dir), benchmark, window_words=WINDOW_WORDS
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return detect_pii(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{k}'))) AS n_{k}"
            for k in kinds
        ),
        f"sha2({spans_template.format('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
