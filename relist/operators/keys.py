"""Key-based operations: deduplication, joins against id lists, key layouts and key validation."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default range key for lookup rows whose source has none.
NO_RANGE_KEY = "SK#NONE"

# Broadcast threshold, as measured by `key_bytes_sql`: roughly one to two million keys.
BROADCAST_BYTES = 64 * 1024**2

# Number of partitions per id in a salted join. Adaptive query execution splits them further.
NUM_SALT_BUCKETS = 16


class InvalidKeyError(ValueError):
    """Raised when a key column is missing or contains nulls."""


def key_bytes_sql(key: Sequence[str]) -> str:
    """Return a SQL aggregate that estimates the in-memory size of the keys, in bytes."""
    return f"coalesce(sum(16 + octet_length(concat_ws('', {', '.join(key)}))), 0)"


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether the size is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def listed(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame from a small list of strings."""
    array_col = F.from_json(F.lit(json.dumps(list(values))), "array<string>")
    return spark.tvf.explode(array_col).toDF(column)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_metrics(rows: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Compute the SQL aggregates in `metrics`, returning one row with a column per metric."""
    return rows.select(
        *(F.expr(agg_sql).alias(name) for name, agg_sql in metrics.items())
    )


def latest_struct_agg(columns: Sequence[str], order: Sequence[str]) -> Column:
    """Build the aggregate `last`: a struct of `columns` from the latest row by `order`.

    Nulls sort lowest. Unlike a window function, this allows partial aggregation, so each task
    shuffles one row per key regardless of skew. It also works on streaming DataFrames.
    """
    return F.expr(
        f"max_by(struct({', '.join(columns)}), struct({', '.join(order)})) AS last"
    )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, returning the key and `columns` of the latest row by `order`."""
    return (
        rows.groupBy(*key)
        .agg(latest_struct_agg(columns, order))
        .selectExpr(*key, "last.*")
    )


def semi_join_ids(
    rows: DataFrame,
    column: str,
    ids: DataFrame,
    prefix: str = "",
    salt: str | None = None,
) -> DataFrame:
    """Return the rows whose `column` equals `prefix` plus an id from the first column of `ids`.

    Duplicate ids never duplicate rows. For a skewed join key, set `salt` to a column that varies
    within an id. Its rows are then spread over `NUM_SALT_BUCKETS` partitions, with the id
    replicated to each.
    """
    return _join_ids(rows, column, ids, prefix, salt, "left_semi")


def anti_join_ids(rows: DataFrame, column: str, ids: DataFrame, salt: str) -> DataFrame:
    """Return the rows with no match in `ids`, including those whose `column` is null.

    Rows are salted on the `salt` column, and each distinct (id, salt) pair is looked up once.
    """
    salted_df = rows.selectExpr(
        "*",
        f"struct({column} AS id, pmod(hash({salt}), {NUM_SALT_BUCKETS})) AS _salted",
    )
    unmatched_keys = _join_ids(
        salted_df.select("_salted").distinct(), "_salted.id", ids, "", None, "left_anti"
    )
    return salted_df.join(unmatched_keys, "_salted", "left_semi").drop("_salted")


def join_skewed(
    rows: DataFrame,
    column: str,
    ids: DataFrame,
    prefix: str = "",
    *,
    salt: str,
    how: str = "left_semi",
) -> DataFrame:
    """Join like `semi_join_ids`, but on a skewed key. An inner join adds the other `ids` columns.

    Eagerly computes the size of `ids`, then uses a broadcast join if it fits or a salted join if not.
    """
    if fits_broadcast(ids.selectExpr(key_bytes_sql(ids.columns)).first()[0]):
        return _join_ids(rows, column, F.broadcast(ids), prefix, None, how)
    return _join_ids(rows, column, ids, prefix, salt, how)


def _join_ids(
    rows: DataFrame,
    column: str,
    ids: DataFrame,
    prefix: str,
    salt: str | None,
    how: str,
) -> DataFrame:
    # The computed join key forces a separate shuffle of `ids`, even when the prefix is empty.
    # Adaptive query execution only splits a skewed join if both sides come directly from a shuffle.
    extra_columns = ids.columns[1:] if how == "inner" else []
    keys_df = ids.select(F.concat(F.lit(prefix), ids.columns[0]), *extra_columns).toDF(
        "_wanted", *extra_columns
    )
    join_condition = f"{column} = _wanted"
    if salt:
        keys_df = keys_df.selectExpr(
            "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
        ).hint("merge")
        join_condition += f" AND pmod(hash({salt}), {NUM_SALT_BUCKETS}) = _salt"
    return rows.join(keys_df, F.expr(join_condition), how).drop("_wanted", "_salt")


def flag_existing(
    rows: DataFrame, target_df: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` marking keys found in `target_df`, which must be unique by key."""
    # Spark underestimates the size of a wide table's key columns and would broadcast millions of keys.
    existing_keys = target_df.selectExpr(*key, f"true AS {name}").hint("merge")
    return rows.join(existing_keys, list(key), "left").withColumn(
        name, F.isnotnull(name)
    )


@dataclass(frozen=True)
class KeyLayout:
    """Column names of a target table's hash key and optional range key."""

    hash_key: str
    range_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [self.hash_key, self.range_key] if self.range_key else [self.hash_key]

    def align(
        self,
        rows: DataFrame,
        hash_source: str,
        range_source: str | None,
        default: str | None = None,
    ) -> DataFrame:
        """Populate the key columns from `hash_source` and `range_source`, keeping other columns.

        `default` is used as the range key if `range_source` is None or not a column of `rows`.
        """
        require_key_columns(rows, [hash_source])
        key_exprs = {self.hash_key: F.col(hash_source)}
        if self.range_key and default is not None and range_source not in rows.columns:
            key_exprs[self.range_key] = F.lit(default)
        elif self.range_key:
            require_key_columns(rows, [range_source or self.range_key])
            key_exprs[self.range_key] = F.col(range_source or self.range_key)
        return rows.withColumns(key_exprs)

    def align_segments(self, rows: DataFrame) -> DataFrame:
        """Populate the key columns of catalog rows from catalog_id and segment."""
        return self.align(rows, "catalog_id", "segment")

    def align_references(
        self, rows: DataFrame, range_source: str | None = "sk"
    ) -> DataFrame:
        """Populate lookup key columns from pk and `range_source`, which falls back to `NO_RANGE_KEY`."""
        return self.align(rows, "pk", range_source, NO_RANGE_KEY)


def require_key_columns(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `InvalidKeyError` if a key column is missing from the schema. No data is read."""
    existing_columns = {name.lower() for name in rows.columns}
    if missing_columns := [
        name for name in key if name.lower() not in existing_columns
    ]:
        raise InvalidKeyError(f"absent key columns: {', '.join(missing_columns)}")


def build_key_report(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key column with its presence, null count and validation result."""
    null_count_exprs = {
        name: (
            f"count_if({name} IS NULL)"
            if name in rows.columns
            else "cast(NULL AS bigint)"
        )
        for name in key
    }
    map_entries = ", ".join(
        f"'{name}', {count_sql}" for name, count_sql in null_count_exprs.items()
    )
    return (
        rows.selectExpr("count(*) AS total_rows", f"map({map_entries}) AS nulls")
        .selectExpr("total_rows", "explode(nulls) AS (key_column, null_rows)")
        .selectExpr(
            "key_column",
            "total_rows",
            "null_rows IS NOT NULL AS present",
            "null_rows",
            "null_rows <=> 0 AS passed",
        )
    )


def assert_valid_keys(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `InvalidKeyError` listing any key columns that are missing or contain nulls."""
    failed_checks = build_key_report(rows, key).filter("NOT passed").take(len(key))
    if failed_checks:
        errors = (
            f"{row.key_column} is {'null' if row.present else 'absent'}"
            for row in failed_checks
        )
        raise InvalidKeyError("bad key columns: " + ", ".join(errors))
