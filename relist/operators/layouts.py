"""Convert typed tables and export lines to the flat source layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StructType

from relist.functions.payloads import prevent_pushdown
from relist.functions.typed_items import decode_line, stored_strings
from relist.functions.values import encode_base64, to_compact_json, unwrap_numbers
from relist.model import AMENITIES, ATTRIBUTES, CATALOG_SEGMENTS, PRICE, Country
from relist.operators.columns import (
    build_allowed_struct,
    field_or_null,
    first_existing_column,
    get_field_type,
)
from relist.operators.history import filter_segments
from relist.operators.keys import InvalidKeyError, require_key_columns, union_by_name
from relist.tables import LISTINGS, STRING

# Candidate paths to the payload fields in a typed source.
_PAYLOAD_PATHS = (("data", "struct"), ("data",))

# Allowlist of typed source payload fields for each catalog segment.
ALLOWED_FIELDS = {
    ATTRIBUTES: (
        "age",
        "available_from",
        "bathrooms",
        "bedrooms",
        "category",
        "developer",
        "finishing_type",
        "floor_number",
        "furnishing_type",
        "has_garden",
        "has_kitchen",
        "has_parking_on_site",
        "land_number",
        "living_rooms",
        "moj_deed_location_description",
        "number_of_floors",
        "owner_name",
        "parking_slots",
        "plot_number",
        "plot_size",
        "size",
        "street",
        "title",
        "type",
        "unit_number",
        "user_confirmed_data_is_correct",
    ),
    PRICE: (
        "amounts",
        "downpayment",
        "FilterAmount",
        "minimal_rental_period",
        "mortgage",
        "number_of_cheques",
        "number_of_mortgage_years",
        "obligation",
        "on_request",
        "payment_methods",
        "SortAmount",
        "type",
        "utilities_inclusive",
        "value_affected",
    ),
}


def with_segment_column(source: DataFrame) -> DataFrame:
    """Normalize the segment column name to `segment`. Legacy tables use `sk`."""
    for name in ("segment", "sk"):
        if get_field_type(source, name) is not None:
            return source.withColumnRenamed(name, "segment")
    raise InvalidKeyError("the source has neither a segment nor an sk column")


def union_layouts(
    sources: Mapping[Country, DataFrame],
    fields: Mapping[str, tuple[Sequence[str], str]],
) -> DataFrame:
    """Union the catalog segments from sources of any layout, adding a `country` column.

    `fields` maps each output column to its source path and data type. Missing fields are null.
    """
    dfs = []
    for country, source in sources.items():
        df = filter_segments(with_segment_column(source), CATALOG_SEGMENTS)
        column_exprs = {
            name: field_or_null(df, path, dtype)
            for name, (path, dtype) in fields.items()
        }
        column_exprs = {"country": F.lit(country.code), **column_exprs}
        dfs.append(df.withColumns(column_exprs).selectExpr(*column_exprs))
    return union_by_name(dfs)


def flatten_typed(source: DataFrame) -> DataFrame:
    """Convert a typed source to the flat layout, serializing all payload fields to JSON.

    Street field names are title-cased to match the flat layout, and wrapped numbers are unwrapped.
    """
    segment_payloads = {}
    for path in _PAYLOAD_PATHS:
        if isinstance(payload_type := get_field_type(source, *path), StructType):
            payload = unwrap_numbers(first_existing_column(source, path), payload_type)
            if isinstance(
                street_type := get_field_type(source, *path, "street"), StructType
            ):
                renamed_fields = (
                    payload["street"][name].alias(name.title())
                    for name in street_type.names
                )
                street_struct = F.when(
                    payload["street"].isNotNull(), F.struct(*renamed_fields)
                )
                payload = payload.withField("street", street_struct)
            segment_payloads = dict.fromkeys(ALLOWED_FIELDS, payload)
            break
    return _flatten_source(source, segment_payloads)


def flatten_allowed(source: DataFrame) -> DataFrame:
    """Convert a typed source to the flat layout, keeping only `ALLOWED_FIELDS`, as stored.

    All segments of a typed source share one payload schema, so fields leak between segments.
    """
    allowlists = ALLOWED_FIELDS.items()
    segment_payloads = {
        segment: build_allowed_struct(source, names, _PAYLOAD_PATHS)
        for segment, names in allowlists
    }
    return _flatten_source(source, segment_payloads)


def _flatten_source(
    source: DataFrame, segment_payloads: Mapping[str, Column | None]
) -> DataFrame:
    df = with_segment_column(source)
    require_key_columns(df, ["listing_id"])
    column_exprs = {
        "data": _typed_payload_to_json(
            df,
            {
                AMENITIES: first_existing_column(df, ["data", "array"]),
                **segment_payloads,
            },
        ),
        "description": _to_string_map(df, ["description"]),
        "hashes": _to_string_map(df, ["hashes", "m"], ["hashes"]),
    }
    return LISTINGS.conform(df.withColumns(column_exprs))


def _typed_payload_to_json(
    df: DataFrame, segment_payloads: Mapping[str, Column | None]
) -> Column:
    """Serialize each segment's entry in `segment_payloads` to JSON, defaulting to the full payload."""
    full_payload = first_existing_column(df, *_PAYLOAD_PATHS)
    if full_payload is None or get_field_type(df, "data") == STRING:
        return field_or_null(df, ["data"], "string")
    json_col = to_compact_json(full_payload)
    for segment, payload in segment_payloads.items():
        if payload is not None:
            json_col = F.when(
                F.expr(f"segment = '{segment}'"), to_compact_json(payload)
            ).otherwise(json_col)
    return F.when(F.isnotnull("data"), json_col)


def _to_string_map(df: DataFrame, *paths: Sequence[str]) -> Column:
    """Convert the first map or struct found at `paths` to a string map."""
    for path in paths:
        dtype = get_field_type(df, *path)
        column = first_existing_column(df, path)
        if isinstance(dtype, StructType):
            return F.from_json(to_compact_json(column), "map<string,string>")
        if isinstance(dtype, MapType) and isinstance(dtype.valueType, BinaryType):
            return F.transform_values(column, lambda _, digest: encode_base64(digest))
        if isinstance(dtype, MapType):
            return column
    return F.lit(None)


def extract_export_attributes(
    lines_df: DataFrame, attribute_names: Sequence[str]
) -> DataFrame:
    """Extract the named string attributes verbatim, skipping export lines without an item."""
    decoded_df = lines_df.select(
        prevent_pushdown(stored_strings("body", attribute_names)).alias("item")
    )
    return decoded_df.filter("item IS NOT NULL").selectExpr("item.*")


def decode_export(lines_df: DataFrame) -> DataFrame:
    """Parse each export line once, adding its `status` and its item in the flat layout.

    The status is 'bad_json', 'no_item', 'no_key' or 'ok', in that order of precedence. Attributes
    that are not in the schema or don't fit their column are preserved as JSON in `undeclared`.
    """
    decoded_df = lines_df.withColumn("line", decode_line("body", LISTINGS.schema))
    return decoded_df.selectExpr(*lines_df.columns, "line.*")
