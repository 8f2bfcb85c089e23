"""Shared DataFrame helpers for operators: internal column names, skew-safe joins and sampling."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from relist.llm.batches import broadcast_object
from relist.sources.folders import Folder, MaterializedRows, materialize

# Maximum row count for broadcasting a table with a few numeric columns (about 20 MB).
BROADCAST_ROWS = 250_000

# Number of salt values per join key when a lookup table is too large to broadcast.
NUM_SALTS = 4096

# Size of the Bloom filter in `bloom_prefilter`, in 64-bit words.
FILTER_WORDS = 2**20

# Minimum Parquet input size that justifies a separate task, and Spark's default split size.
MIN_TASK_BYTES = 1024**2
MAX_TASK_BYTES = 128 * 1024**2


class Corpus:
    """Input rows with internal column names that cannot collide with an operator's columns."""

    def __init__(self, docs: DataFrame) -> None:
        self._names = docs.columns
        self.rows = docs.toDF(*(f"_{i}" for i in range(len(self._names))))

    def name(self, column: str) -> str:
        """Return the internal name of the input `column` in `rows`."""
        indices = [i for i, name in enumerate(self._names) if name == column]
        if len(indices) != 1:
            raise ValueError(
                f"expected one column named {column}, found {len(indices)}"
            )
        return f"_{indices[0]}"

    def text(self, column: str) -> Column:
        """Return `column` as a string, replacing invalid UTF-8 bytes with U+FFFD."""
        return F.make_valid_utf8(F.col(self.name(column)).cast("string"))

    def identity(self, id_col: str, text_col: str) -> Column:
        """Return the key that identifies and sorts documents: id (nulls last), then text hash."""
        doc_id = self.name(id_col)
        text = self.name(text_col)
        if not isinstance(self.rows.schema[doc_id].dataType, IntegralType):
            raise TypeError(f"{id_col} must hold integers")
        return F.expr(
            f"struct(isnull({doc_id}) AS no_id, {doc_id} AS id, xxhash64({text}) AS h)"
        )

    def restore(self, rows: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the input column names and append `result_cols`, replacing same-named columns."""
        reserved = {col_name.lower() for col_name in result_cols}
        input_cols = enumerate(self._names)
        cols = [
            F.col(f"_{i}").alias(name)
            for i, name in input_cols
            if name.lower() not in reserved
        ]
        return rows.select(*cols, *result_cols)


def read_repartitioned(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a Parquet table, repartitioning by `key` if it has too few files to use all cores.

    Spark never splits a row group, and processing text costs far more than shuffling it. A table
    that is large or has many files is read without a shuffle.
    """
    df = spark.read.parquet(path)
    total_bytes = Folder(spark, path).size()
    n_tasks = min(spark.sparkContext.defaultParallelism, total_bytes // MIN_TASK_BYTES)
    if total_bytes < n_tasks * MAX_TASK_BYTES and 2 * len(df.inputFiles()) <= n_tasks:
        return df.repartition(n_tasks, key)
    return df


def remove_lines(text: str, line_nos_col: str) -> Column:
    """Return column `text` without the zero-based lines listed in array column `line_nos_col`."""
    retained_expr = f"array_except(sequence(0, size(lines) - 1), {line_nos_col})"
    concat_expr = (
        f"array_join(transform({retained_expr}, number -> lines[number]), chr(10))"
    )
    filtered_expr = (
        f"transform(array(split({text}, chr(10))), lines -> {concat_expr})[0]"
    )
    return F.expr(
        f"CASE WHEN size({line_nos_col}) > 0 THEN {filtered_expr} ELSE {text} END"
    )


def lookup(rows: DataFrame, key: str, table: MaterializedRows, value: str) -> DataFrame:
    """Left-join `value` from a table of (unique key, fixed-width value); null for unmatched keys.

    Handles arbitrary key skew. A small table is broadcast. Otherwise the rows are salted, and each
    lookup entry is replicated only for the salts that occur with its key.
    """
    lookup_df = table.rows.toDF(key, value)
    if table.count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    hashable_cols = [
        c for c, dtype in rows.dtypes if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable_cols), F.lit(NUM_SALTS))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def bloom_prefilter(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return rows whose `key` is in `keys_df`, plus false positives, without shuffling `rows`.

    Prunes the large side of a join with a fixed-size Bloom filter. More keys raise the false
    positive rate, which affects only performance.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(FILTER_WORDS))
    bit = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bit.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def apply_broadcast_index(
    rows: DataFrame,
    entries: DataFrame,
    max_bytes: int,
    build_index: Callable[[pa.Table], Any],
    apply_index: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Build an index from a table of strings, broadcast it and apply it to `rows`.

    The table size is estimated first. If it exceeds `max_bytes`, it is hash-partitioned into shards
    of about that size. Each shard's index is applied in turn, materializing rows between passes.
    """
    entries = entries.distinct()
    entry_bytes = F.octet_length(F.concat_ws("", *entries.columns)) + 16
    n_shards = math.ceil((entries.agg(F.sum(entry_bytes)).first()[0] or 1) / max_bytes)
    shard = F.pmod(F.xxhash64(*entries.columns), F.lit(n_shards))
    for i in range(n_shards):
        index = broadcast_object(
            rows.sparkSession, build_index(entries.filter(shard == i).toArrow())
        )
        rows = apply_index(rows, index)
        if i < n_shards - 1:
            rows = materialize(rows).rows
            index.unpersist()
    return rows


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return `text` and `label` for up to `limit` documents labelled 0 or 1, sampled by id hash.

    Deduplicates by id and by text, resolving label conflicts to 1. Null text is treated as empty.
    """
    corpus = Corpus(docs)
    label_corpus = Corpus(labels)
    text = F.coalesce(corpus.text(text_col), F.lit(""))
    texts_df = corpus.rows.select(corpus.name(id_col), text).toDF("id", "text")
    sampled_df = (
        label_corpus.rows.select(
            label_corpus.name(id_col), F.col(label_corpus.name(label_col)).cast("int")
        )
        .toDF("id", "label")
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    return (
        texts_df.join(F.broadcast(sampled_df), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
