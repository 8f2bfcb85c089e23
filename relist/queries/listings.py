"""Queries that read the source: current rows, typed fields, scopes and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.model import (
    AMENITIES,
    ATTRIBUTES,
    CATALOG_SEGMENTS,
    DESCRIPTION,
    METADATA,
    PRICE,
    STATE,
    segment_name,
)
from relist.operators import extract, scopes
from relist.operators.history import SEGMENT_KEY
from relist.operators.keys import union_by_name
from relist.queries import rehearsal
from relist.tables import REFERENCES, RUN_SCOPES


def latest_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row and the version count for each listing and segment."""
    history = rehearsal.history(spark, data_dir)
    return history.current_with_versions(["version", "updated_at", "row_time", "data"])


def listing_base_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest update time and first non-null value of other base fields."""
    return rehearsal.history(spark, data_dir).base_fields()


def assemble_listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each listing's current segments into one wide row and list its missing segments."""
    segment_columns = {
        **dict.fromkeys((AMENITIES, ATTRIBUTES, PRICE, STATE), ["data"]),
        DESCRIPTION: ["description"],
        METADATA: ["client_id"],
    }
    names = sorted(map(segment_name, CATALOG_SEGMENTS))
    missing_sql = ", ".join(
        f"if({name.lower()} IS NULL, '{name}', NULL)" for name in names
    )
    return (
        rehearsal.history(spark, data_dir)
        .assembled(segment_columns, every_listing=True)
        .selectExpr(
            "listing_id",
            "metadata.client_id",
            "amenities.data AS amenities_data",
            "attributes.data AS attributes_data",
            "description.description['en'] AS description_en",
            "price.data AS price_data",
            "state.data AS state_data",
            f"array_compact(array({missing_sql})) AS missing_segments",
        )
    )


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's loosely typed attributes into flat, typed columns."""
    typed_df = extract.typed_segment(rehearsal.history(spark, data_dir), ATTRIBUTES)
    nested_fields = {"street": ("width", "direction"), "title": ("en", "ar")}
    columns = []
    for name in typed_df.schema["attributes"].dataType.names:
        flattened = [
            f"attributes.{name}.{field} AS {name}_{field}"
            for field in nested_fields.get(name, ())
        ]
        columns.extend(flattened or [f"attributes.{name}"])
    return typed_df.selectExpr("listing_id", *columns)


def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's price into typed columns, applying defaults."""
    typed_df = extract.typed_segment(rehearsal.history(spark, data_dir), PRICE)
    return typed_df.selectExpr("listing_id", "price.*")


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's client, user and location IDs, reference and publish timestamps."""
    typed_df = extract.typed_segment(rehearsal.history(spark, data_dir), METADATA)
    return typed_df.selectExpr("listing_id", "metadata.*")


def extract_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's catalog state, derived stage and stored stage."""
    run = rehearsal.new_run(spark, data_dir)
    return extract.typed_segment(run.history, STATE, run.states).selectExpr(
        "listing_id",
        "state.state_type",
        "state.stage",
        "state.stored_stage",
        "coalesce(array_size(state.reasons), 0) AS reason_count",
    )


def normalize_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize street width and direction from every source format for catalog and search."""
    return extract.streets(rehearsal.history(spark, data_dir))


def amenity_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per amenity across both plain and typed list encodings."""
    return extract.amenity_counts(rehearsal.history(spark, data_dir))


def resolve_run_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored scope to its listings, with a segment count per listing."""
    history = rehearsal.history(spark, data_dir)
    resolved_df = scopes.resolve_scopes(
        rehearsal.read(spark, data_dir, RUN_SCOPES), history
    )
    segment_counts_df = (
        history.keys().groupBy("listing_id").agg(F.expr("count(*) AS segments"))
    )
    return resolved_df.join(segment_counts_df, "listing_id", "left").selectExpr(
        "scope_name", "listing_id", "basis", "coalesce(segments, 0) AS segments"
    )


def listings_of_clients(
    spark: SparkSession, data_dir: str, scope: str = "agencies"
) -> DataFrame:
    """Return the listings currently owned by in-scope clients."""
    client_ids = rehearsal.client_ids(spark, data_dir, scope)
    listings_df = scopes.get_client_listings(
        rehearsal.history(spark, data_dir), client_ids
    )
    return listings_df.selectExpr("listing_id", "client_id")


def read_listings_by_id(
    spark: SparkSession,
    data_dir: str,
    scope: str = "pilot",
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Read all stored rows for the in-scope listing IDs, optionally filtered by segment."""
    run = rehearsal.new_run(spark, data_dir)
    selection = run.select(scopes.Scope(rehearsal.listing_ids(spark, data_dir, scope)))
    matched_df = selection.of(run.history).writes(segments)
    return matched_df.selectExpr(*SEGMENT_KEY, "version", "updated_at", "data")


def read_references_by_key(
    spark: SparkSession,
    data_dir: str,
    client_scope: str = "agencies",
    listing_scope: str = "pilot",
) -> DataFrame:
    """Look up references by client, and legacy references by listing key (where pk = sk)."""
    references_df = (
        rehearsal.read(spark, data_dir, REFERENCES).drop("created_at").distinct()
    )
    client_ids = rehearsal.client_ids(spark, data_dir, client_scope)
    listing_ids = rehearsal.listing_ids(spark, data_dir, listing_scope)
    matches_by_lookup = {
        "client": scopes.filter_references_by_clients(references_df, client_ids),
        "listing": scopes.filter_references_by_listing_keys(references_df, listing_ids),
    }
    return union_by_name(
        df.selectExpr(f"'{lookup}' AS lookup", "pk", "sk", "client_id", "listing_id")
        for lookup, df in matches_by_lookup.items()
    )
