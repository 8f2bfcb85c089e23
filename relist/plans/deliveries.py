"""Jobs that export a transformed copy of a table, or a model fitted on it, to a new folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from relist.functions.typed_items import item_line
from relist.model import DOCUMENT_LIMIT
from relist.operators import columns, documents, estimates
from relist.operators.documents import SizeUnit
from relist.operators.history import History
from relist.operators.keys import (
    KeyLayout,
    assert_valid_keys,
    fits_broadcast,
    key_bytes_sql,
)
from relist.plans.run import Outcome, Result, Run, job
from relist.session import run_concurrently
from relist.sources.folders import materialize, save_parquet, write_new
from relist.sources.keyed_table import KeyedTable
from relist.sources.switch import VersionedStore

# Maximum number of output tables (one per schema) written concurrently.
_MAX_CONCURRENT_WRITES = 16


@job
def deliver_items(run: Run, location: str) -> Result:
    """Export the country's catalog rows as text files with one typed item per line.

    Files are written to a new folder under `location`, returned as the result's `report`. The
    location's marker points to that folder once the write completes. `details` holds each row's
    key and `line`.
    """
    catalog_df = run.catalog.read().filter(
        run.country.has_catalog_id() | F.isnull("catalog_id")
    )
    assert_valid_keys(catalog_df, run.catalog.key)
    lines_df = catalog_df.select(
        "catalog_id", "segment", item_line(catalog_df.columns).alias("line")
    )

    store = VersionedStore(run.spark, location)
    observation = Observation()
    (version, _), folder = store.current(), store.new_folder()
    path = f"{store.location}/{folder}"
    lines_df.select("line").observe(
        observation, F.expr("count(*) AS items")
    ).write.text(path)
    store.advance(version, {"folders": [folder]})
    return Result(Outcome.LOADED, observation.get, details=lines_df, report=path)


def export_with_key_layout(table: KeyedTable, layout: KeyLayout, folder: str) -> int:
    """Export a table with another store's key names for bulk import and return the row count."""
    aligned_df = layout.align(table.read(), *table.key)
    assert_valid_keys(aligned_df, layout.columns)
    return write_new(aligned_df, folder).count


def export_populated_columns(df: DataFrame, folder: str) -> DataFrame:
    """Export each segment without its unpopulated columns and return the completeness profile."""
    profile_df = materialize(columns.profile_column_completeness(df)).rows
    _export_per_segment(
        df, "segment", profile_df, "column_name", columns.keep_columns, folder
    )
    return profile_df


def export_populated_fields(
    df: DataFrame, segment_column: str, struct_path: tuple[str, ...], folder: str
) -> DataFrame:
    """Export each segment without unpopulated struct fields and return the completeness profile."""

    def select_fields(segment_df: DataFrame, field_names: list[str]) -> DataFrame:
        return columns.select_struct_fields(segment_df, struct_path, field_names)

    profile_df = materialize(
        columns.profile_field_completeness(df, segment_column, struct_path)
    ).rows
    _export_per_segment(
        df, segment_column, profile_df, "field_name", select_fields, folder
    )
    return profile_df


def _export_per_segment(
    df: DataFrame,
    segment_column: str,
    profile_df: DataFrame,
    name_column: str,
    select_fields: Callable[[DataFrame, list[str]], DataFrame],
    folder: str,
) -> None:
    """Write one table per distinct set of retained columns or fields, partitioned by segment."""
    field_names_expr = F.expr(
        f"sort_array(collect_list(if(kept, {name_column}, NULL))) AS _kept"
    )
    segment_schemas = profile_df.groupBy(F.col(segment_column).alias("of_segment")).agg(
        field_names_expr
    )
    segment_schemas = materialize(
        segment_schemas, {"bytes": key_bytes_sql(["of_segment"])}
    )
    join_hint = (
        "broadcast" if fits_broadcast(segment_schemas.metrics["bytes"]) else "merge"
    )

    def write_table(schema_index: int, field_names: list[str]) -> None:
        segments_df = (
            segment_schemas.rows.filter(F.col("_kept") == F.lit(field_names))
            .drop("_kept")
            .hint(join_hint)
        )
        matched_df = df.join(
            segments_df, F.equal_null(segment_column, "of_segment"), "left_semi"
        )
        pruned_df = select_fields(matched_df, field_names).withColumn(
            "of_segment", F.col(segment_column)
        )
        save_parquet(
            pruned_df, f"{folder}/schema-{schema_index:04d}", partition_by="of_segment"
        )

    # Building a query plan requires its schema, so fetch the schemas to the driver in batches.
    schemas = (
        segment_schemas.rows.select("_kept")
        .distinct()
        .orderBy("_kept")
        .toLocalIterator()
    )
    write_tasks = (
        partial(write_table, i, field_names) for i, (field_names,) in enumerate(schemas)
    )
    for batch in batched(write_tasks, _MAX_CONCURRENT_WRITES):
        run_concurrently(df.sparkSession, *batch)


def export_by_size(
    search_df: DataFrame,
    folder: str,
    limit: int = DOCUMENT_LIMIT,
    unit: SizeUnit = "chars",
) -> DataFrame:
    """Write `fitting` and `oversized` partitions in one pass and return document size statistics."""
    size_category = F.when(documents.is_oversized(limit, unit), "oversized").otherwise(
        "fitting"
    )
    save_parquet(
        search_df.withColumn("size", size_category), folder, partition_by="size"
    )
    return documents.compute_size_statistics(search_df, limit)


def export_size_model(search_df: DataFrame, history: History, folder: str) -> DataFrame:
    """Fit and save the media size model, then return its prediction for every listing."""
    coefficient_exprs = {"intercept": "first(intercept)", "slope": "first(slope)"}
    saved_model = write_new(
        estimates.fit_media_size(search_df), folder, coefficient_exprs
    )
    return estimates.predict_media_size(history, **saved_model.metrics)
