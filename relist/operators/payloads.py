"""Profile and clean whole payloads, regardless of segment or schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from relist.functions.cleaning import (
    TOP_LEVEL_RULES,
    extract_coerced_values,
    prune_payload,
    top_level_prunings,
    unwrap_payload,
)
from relist.functions.payloads import field_name, prevent_pushdown, read_payload
from relist.functions.states import STATE_PATHS, STATE_SHAPE, StateMap, coalesce_paths
from relist.functions.trees import any_depth, path_kinds, register_module_by_value
from relist.model import STATE
from relist.operators.history import History

_PATH_COUNT_TYPE = pa.struct(
    {
        "segment": pa.string(),
        "path": pa.string(),
        "kind": pa.string(),
        "rows": pa.int64(),
    }
)


def _non_payload_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "data"]


def unwrap(df: DataFrame) -> DataFrame:
    """Replace `data` with its `shape` and the payload's `kind`, `size` and JSON string."""
    return df.withColumn("held", unwrap_payload("data")).selectExpr(
        *_non_payload_columns(df), "held.*"
    )


def prune_deep(df: DataFrame) -> DataFrame:
    """Recursively remove nulls and empty containers from `data`, and list its `leaf_paths`.

    Rows whose payload is not an object or an array are dropped.
    """
    pruned_df = df.withColumn("pruned", prevent_pushdown(prune_payload("data")))
    return pruned_df.where("pruned IS NOT NULL").selectExpr(
        *_non_payload_columns(df), "pruned.*"
    )


def prune_top_level(
    df: DataFrame, rules: tuple[str, ...] = tuple(TOP_LEVEL_RULES)
) -> DataFrame:
    """Prune top-level fields from `data`, returning one row per object payload and rule.

    `members` lists the remaining fields and `removed` counts the rest. Nested values are unchanged.
    """
    return df.select(
        *_non_payload_columns(df), F.inline(top_level_prunings("data", rules))
    )


def extract_coerced_scalars(df: DataFrame) -> DataFrame:
    """Explode each payload into one row per scalar, after coercing booleans, numbers and objects."""
    return df.select(
        *_non_payload_columns(df), F.inline(extract_coerced_values("data"))
    )


def infer_union_schema(df: DataFrame) -> DataFrame:
    """Return every path and data type in each segment's payloads, with its row count.

    There is no sampling, so a field in just one row is reported, but each distinct payload is
    traversed only once. `conflict` flags paths with more than one non-null type.
    """

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple] = Counter()
            with any_depth():
                for segment, payload_json, row_count in zip(
                    *batch.to_pydict().values()
                ):
                    for path, kind in path_kinds(payload_json):
                        counts[segment, path, kind] += row_count
            counts_array = pa.array(
                [(*key, count) for key, count in counts.items()], _PATH_COUNT_TYPE
            )
            yield pa.RecordBatch.from_struct_array(counts_array)

    register_module_by_value(path_kinds)
    distinct_payloads_df = (
        df.where("data IS NOT NULL").groupBy("segment", "data").count()
    )
    partial_counts_df = distinct_payloads_df.mapInArrow(
        count_paths, from_arrow_type(_PATH_COUNT_TYPE)
    )
    path_counts_df = partial_counts_df.groupBy("segment", "path", "kind").agg(
        F.expr("sum(rows) AS row_count")
    )
    type_count = F.expr("count_if(kind <> 'null')").over(
        Window.partitionBy("segment", "path")
    )
    return path_counts_df.withColumn("conflict", type_count > 1)


def profile_states(history: History, state_map: StateMap) -> DataFrame:
    """Count listings by source state and where it is stored, adding the mapped catalog state."""
    state_df = history.current_of(STATE, "data", "state_type")
    parsed_df = state_df.withColumn("members", read_payload("data", STATE_SHAPE))
    when_clauses = " ".join(
        f"WHEN members.{field_name(path)} IS NOT NULL THEN '{path}'"
        for path in STATE_PATHS
    )
    resolved_df = parsed_df.withColumn(
        "payload_state", coalesce_paths("members", STATE_PATHS)
    ).selectExpr(
        f"CASE {when_clauses} WHEN state_type IS NOT NULL THEN 'column' ELSE 'nowhere' END AS found_in",
        "lower(coalesce(payload_state, state_type, '(none)')) AS source_state",
    )
    return resolved_df.groupBy("found_in", "source_state").agg(
        state_map.entry("source_state").alias("catalog_state"),
        F.expr("count(*) AS listings"),
    )
