"""Transform source rows into catalog and lookup table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.functions.cleaning import normalize_attributes
from relist.functions.payloads import TEXT, read_payload
from relist.functions.states import (
    REASON_SHAPE,
    STATE_PATHS,
    STATE_SHAPE,
    StateMap,
    coalesce_paths,
    extract_reasons,
)
from relist.functions.times import format_utc_timestamp
from relist.functions.values import to_compact_json, null_if_empty, stable_hashes
from relist.model import (
    AMENITIES,
    ATTRIBUTES,
    CATALOG_SEGMENTS,
    DESCRIPTION,
    METADATA,
    PRICE,
    REFERENCE_PREFIX,
    STATE,
    Country,
)
from relist.operators.history import SEGMENT_KEY, segment_data_sql, filter_segments
from relist.operators.keys import get_latest_per_key
from relist.tables import CATALOG

_NON_KEY_COLUMNS = tuple(name for name in CATALOG.columns if name not in CATALOG.key)
_NON_STATE_COLUMNS = tuple(name for name in _NON_KEY_COLUMNS if name != "state_type")

# Non-key columns transferred to the catalog for each segment.
TRANSFER_COLUMNS = {
    AMENITIES: _NON_STATE_COLUMNS,
    ATTRIBUTES: (
        "created_at",
        "updated_at",
        "data",
        "type",
        "category",
        "bedrooms",
        "bathrooms",
    ),
    DESCRIPTION: tuple(name for name in _NON_STATE_COLUMNS if name != "data"),
    PRICE: ("created_at", "updated_at", "data", "price_type", "type"),
    METADATA: _NON_STATE_COLUMNS,
    STATE: _NON_KEY_COLUMNS,
}


def get_transfer_columns(segments: Sequence[str]) -> list[str]:
    """Return the source columns required to transfer the given segments."""
    return [
        name
        for name in _NON_KEY_COLUMNS
        if any(name in TRANSFER_COLUMNS[s] for s in segments)
    ]


def catalog_rows(
    current_df: DataFrame,
    country: Country,
    state_map: StateMap | None,
    segments: Sequence[str] = CATALOG_SEGMENTS,
    *,
    clean_attributes: bool = True,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Transform the current rows of `segments` into catalog rows in one pass, without a shuffle.

    `current_df` must have the columns from `get_transfer_columns`, and STATE requires `state_map`.
    The `extra` columns are passed through. Typed sources need less type inference, so they can
    disable `clean_attributes`.
    """
    df, segment_overrides = current_df, {}
    if AMENITIES in segments:
        segment_overrides[AMENITIES] = {
            "data": F.to_json(null_if_empty(read_payload("data", [TEXT])))
        }
    if ATTRIBUTES in segments and clean_attributes:
        segment_overrides[ATTRIBUTES] = {
            "data": normalize_attributes(F.expr(segment_data_sql(ATTRIBUTES)))
        }
    if METADATA in segments:
        segment_overrides[METADATA] = {
            "published_at": F.expr("coalesce(published_at, first_published_at)"),
            "hashes": null_if_empty(stable_hashes("hashes")),
        }
    if STATE in segments:
        df = df.withColumn(
            "members", read_payload(segment_data_sql(STATE), STATE_SHAPE | REASON_SHAPE)
        )
        source_state = F.coalesce(coalesce_paths("members", STATE_PATHS), "state_type")
        catalog_state = state_map.mapped(source_state)
        payload = F.struct(
            catalog_state.alias("type"), extract_reasons("members").alias("reasons")
        )
        segment_overrides[STATE] = {
            "state_type": catalog_state,
            "data": to_compact_json(payload),
        }

    column_exprs = {"catalog_id": country.prefixed("listing_id")}
    for segment, overrides in segment_overrides.items():
        is_segment = F.expr(f"segment = '{segment}'")
        for name, value in overrides.items():
            column_exprs[name] = F.when(is_segment, value).otherwise(
                column_exprs.get(name, F.expr(name))
            )
    transfer_exprs = (
        _transfer_column_sql(name, segments) for name in get_transfer_columns(segments)
    )
    return df.withColumns(column_exprs).selectExpr(
        *CATALOG.key, *transfer_exprs, *extra
    )


def _transfer_column_sql(name: str, segments: Sequence[str]) -> str:
    excluded_segments = ", ".join(
        f"'{segment}'" for segment in segments if name not in TRANSFER_COLUMNS[segment]
    )
    return (
        f"if(segment IN ({excluded_segments}), NULL, {name}) AS {name}"
        if excluded_segments
        else name
    )


def source_references(references: DataFrame) -> DataFrame:
    """Filter the source lookup table to its reference rows and deduplicate them.

    Rows with a null pk are kept so that key validation catches them.
    """
    return references.filter(
        f"pk IS NULL OR startswith(pk, '{REFERENCE_PREFIX}')"
    ).distinct()


def build_lookup_rows(references: DataFrame, country: Country) -> DataFrame:
    """Re-key reference rows for the shared lookup table and map them to catalog ids."""
    key_exprs = {
        "pk": country.prefixed("pk"),
        "catalog_id": country.prefixed("listing_id"),
    }
    return references.withColumns(key_exprs).selectExpr(
        "pk", "sk", "client_id", "catalog_id", "created_at"
    )


def changes_to_upserts(changes: DataFrame, country: Country) -> DataFrame:
    """Convert a change feed batch to catalog upserts, keeping the highest change_id per key."""
    upserts_df = filter_segments(changes, CATALOG_SEGMENTS).filter("op <> 'REMOVE'")
    latest_df = get_latest_per_key(
        upserts_df, SEGMENT_KEY, ["change_id"], ["data", "changed_at"]
    )
    column_exprs = {
        "catalog_id": country.prefixed("listing_id"),
        "updated_at": format_utc_timestamp(F.col("changed_at")),
    }
    return latest_df.withColumns(column_exprs).selectExpr(
        *CATALOG.key, "data", "updated_at"
    )
