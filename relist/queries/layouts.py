"""Queries that convert between table layouts: typed sources, export lines, columns and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.functions.typed_items import innermost_values, item_scalars
from relist.functions.values import resolve_number_choice
from relist.model import ATTRIBUTES, CATALOG_SEGMENTS, Country
from relist.operators import columns, layouts, reshape
from relist.operators.history import SEGMENT_KEY, filter_segments
from relist.operators.keys import KeyLayout, build_key_report, union_by_name
from relist.plans import deliveries, ingestion
from relist.queries import rehearsal
from relist.sources.folders import new_folder
from relist.tables import EXPORT_LINES, LISTINGS, LOOKUP, REFERENCES

# The key layouts that catalog tables have been created with.
CATALOG_LAYOUTS = {
    "native": KeyLayout("catalog_id", "segment"),
    "generic": KeyLayout("PK", "SK"),
    "mixed": KeyLayout("PK", "segment"),
    "custom": KeyLayout("id", "kind"),
    "single": KeyLayout("id"),
}
LOOKUP_LAYOUT = KeyLayout("ref", "holder")

# Attributes shown on a listing's summary card.
SUMMARY_FIELDS = (
    "category",
    "bedrooms",
    "bathrooms",
    "developer",
    "unit_number",
    "has_garden",
    "title",
)


def _read_typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return rehearsal.read_with_inferred_schema(spark, data_dir, rehearsal.TYPED_SOURCE)


def _read_typed_rows(
    spark: SparkSession, data_dir: str, segments: Sequence[str]
) -> DataFrame:
    """Read the given segments from the typed source, deduplicated by segment key."""
    df = layouts.with_segment_column(_read_typed_source(spark, data_dir))
    return filter_segments(df, segments).dropDuplicates(SEGMENT_KEY)


def align_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of migrated rows under each supported target key layout."""

    def select_keys(name: str, layout: KeyLayout, aligned_df: DataFrame) -> DataFrame:
        key_columns = {"hash": layout.hash_key, "range": layout.range_key}
        exprs = [f"'{name}' AS layout"]
        for key_type, column in key_columns.items():
            if column:
                exprs += [
                    f"'{column}' AS {key_type}_name",
                    f"{column} AS {key_type}_value",
                ]
        return aligned_df.selectExpr(*exprs)

    segments_df = _read_typed_rows(spark, data_dir, CATALOG_SEGMENTS).withColumn(
        "catalog_id", rehearsal.TYPED_COUNTRY.prefixed("listing_id")
    )
    source_df = reshape.source_references(rehearsal.read(spark, data_dir, REFERENCES))
    references_df = reshape.build_lookup_rows(source_df, rehearsal.FLAT_COUNTRY)
    key_dfs = [
        select_keys(name, layout, layout.align_segments(segments_df))
        for name, layout in CATALOG_LAYOUTS.items()
    ]
    for name, range_key_source in {"lookup": "sk", "lookup_bare": None}.items():
        aligned_df = LOOKUP_LAYOUT.align_references(references_df, range_key_source)
        key_dfs.append(select_keys(name, LOOKUP_LAYOUT, aligned_df))
    return union_by_name(key_dfs)


def key_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each key column exists and has no nulls, for five planned writes."""
    references_df = rehearsal.read_with_inferred_schema(
        spark, data_dir, REFERENCES.name
    )
    lookup_df = rehearsal.read_with_inferred_schema(spark, data_dir, LOOKUP.name)
    items_df = layouts.extract_export_attributes(
        rehearsal.read(spark, data_dir, EXPORT_LINES), SEGMENT_KEY
    )
    planned_writes = {
        "references": (references_df, ["pk", "sk"]),
        "references_by_listing": (references_df, ["listing_id", "client_id"]),
        "target_references": (lookup_df, ["catalog_id"]),
        "legacy": (_read_typed_source(spark, data_dir), SEGMENT_KEY),
        "export": (items_df, SEGMENT_KEY),
    }
    return union_by_name(
        build_key_report(df, key_columns).selectExpr(f"'{name}' AS write_name", "*")
        for name, (df, key_columns) in planned_writes.items()
    )


def union_source_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flat and typed sources and drop duplicate rows."""
    sources = {
        rehearsal.FLAT_COUNTRY: rehearsal.read_with_inferred_schema(
            spark, data_dir, LISTINGS.name
        ),
        rehearsal.TYPED_COUNTRY: _read_typed_source(spark, data_dir),
    }
    passthrough_columns = (
        *LISTINGS.key,
        "client_id",
        "location_id",
        "created_at",
        "updated_at",
    )
    fields = {
        name: ([name], LISTINGS.columns[name].simpleString())
        for name in passthrough_columns
    }
    fields["description_en"] = (["description", "en"], "string")
    return layouts.union_layouts(sources, fields).distinct()


def unwrap_number_wrappers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap the typed source's numeric attributes into plain numbers."""
    df = _read_typed_rows(spark, data_dir, [ATTRIBUTES]).selectExpr(
        "listing_id", "data.struct.plot_size", "data.struct.street", "data.struct.size"
    )
    size_columns = {
        "size": resolve_number_choice("size"),
        "whole_size": resolve_number_choice("size", whole=True),
    }
    return columns.unwrap_number_columns(df).withColumns(size_columns)


def rebuild_allowed_fields(
    spark: SparkSession, data_dir: str, allowed_fields: Sequence[str] = SUMMARY_FIELDS
) -> DataFrame:
    """Rebuild the typed source's attribute payloads from an allowlist of fields."""
    rebuilt_df = columns.rebuild_payload(
        _read_typed_rows(spark, data_dir, [ATTRIBUTES]), allowed_fields
    )
    return columns.keep_columns(rebuilt_df, ["listing_id", "data"])


def stringify_complex_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the typed source's nested columns as JSON strings."""
    flat_df = columns.stringify_nested(_read_typed_source(spark, data_dir))
    return flat_df.selectExpr(
        "listing_id", "sk", "quality_score", "description", "data", "hashes"
    )


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each segment without its all-null columns; report which were kept and why."""
    df = filter_segments(
        rehearsal.read_with_inferred_schema(spark, data_dir, LISTINGS.name),
        CATALOG_SEGMENTS,
    )
    return deliveries.export_populated_columns(df, new_folder(spark, "filled-columns"))


def drop_all_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each typed segment without its all-null payload fields; report the fields kept."""
    return deliveries.export_populated_fields(
        _read_typed_source(spark, data_dir),
        "sk",
        ("data", "struct"),
        new_folder(spark, "filled-fields"),
    )


def ingest_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into segment and quarantine tables; return each line's status."""
    lines_df = rehearsal.read(spark, data_dir, EXPORT_LINES)
    result = ingestion.ingest(lines_df, new_folder(spark, "lines"))
    return result.details.selectExpr(
        "line_id",
        "status",
        *LISTINGS.key,
        "client_id",
        "created_at",
        "updated_at",
        "data",
    )


def decode_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten exported items into scalars with their paths, preserving numeric precision."""
    lines_df = rehearsal.read(spark, data_dir, EXPORT_LINES)
    return lines_df.select("line_id", F.inline(item_scalars("body")))


def export_catalog_items(
    spark: SparkSession, data_dir: str, country: str = "AE"
) -> DataFrame:
    """Export a country's catalog as typed items; return every leaf value in the output files."""
    run = rehearsal.new_run(spark, data_dir, Country.parse(country))
    result = deliveries.deliver_items(run, new_folder(spark, "items"))
    file_lines_df = spark.read.text(result.report).toDF("line")
    written_df = result.details.join(file_lines_df, "line", "left_semi")
    return written_df.select(
        "catalog_id", "segment", F.inline(innermost_values("line"))
    )
