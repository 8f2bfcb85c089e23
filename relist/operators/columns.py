"""Column transformations for typed tables, driven by their schema and data completeness."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from relist.functions.values import encode_base64, to_compact_json, unwrap_numbers
from relist.model import AMENITIES, ATTRIBUTES, METADATA, PRICE
from relist.operators.history import SEGMENT_KEY

# Non-key columns that a segment's consumers expect even if every value is null.
REQUIRED_COLUMNS = {
    AMENITIES: ("data",),
    ATTRIBUTES: ("data",),
    PRICE: ("data",),
    METADATA: (
        "created_by_id",
        "updated_by_id",
        "assigned_to_id",
        "broker_id",
        "client_id",
        "location_id",
        "reference",
        "web_id",
        "web_ids",
        "listing_advertisement_number",
        "first_published_at",
        "published_at",
        "version",
        "hashes",
    ),
}


def _quote_path(*path: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)


def get_field_type(rows: DataFrame, *path: str) -> DataType | None:
    """Return the type of a column, struct field or map entry, or None if not in the schema."""
    data_type: DataType | None = rows.schema
    for name in path:
        if isinstance(data_type, MapType):
            data_type = data_type.valueType
        elif isinstance(data_type, StructType):
            data_type = next(
                (f.dataType for f in data_type if f.name.lower() == name.lower()), None
            )
        else:
            return None
    return data_type


def first_existing_column(rows: DataFrame, *paths: Sequence[str]) -> Column | None:
    """Return the first of `paths` that exists in the schema, regardless of its values."""
    existing = (path for path in paths if get_field_type(rows, *path) is not None)
    return next((F.expr(_quote_path(*path)) for path in existing), None)


def field_or_null(rows: DataFrame, path: Sequence[str], null_type: str) -> Column:
    """Return a column, struct field or map entry, or a null of `null_type` if not in the schema."""
    column = first_existing_column(rows, path)
    return F.expr(f"cast(NULL AS {null_type})") if column is None else column


def drop_void_columns(rows: DataFrame) -> DataFrame:
    """Drop NullType columns, which file formats cannot store."""
    typed_columns = (
        field.name for field in rows.schema if not isinstance(field.dataType, NullType)
    )
    return rows.selectExpr(*map(_quote_path, typed_columns))


def stringify_nested(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Serialize nested columns to JSON and binary columns to base64, except those in `exclude`."""
    serialized = {}
    for field in rows.schema:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, (StructType, MapType, ArrayType, VariantType)):
            serialized[field.name] = to_compact_json(_quote_path(field.name))
        elif isinstance(field.dataType, BinaryType):
            serialized[field.name] = encode_base64(F.col(_quote_path(field.name)))
    return rows.withColumns(serialized)


def unwrap_number_columns(rows: DataFrame) -> DataFrame:
    """Replace the number wrappers in every column with plain numbers."""
    return rows.withColumns(
        {
            f.name: unwrap_numbers(F.expr(_quote_path(f.name)), f.dataType)
            for f in rows.schema
        }
    )


def build_allowed_struct(
    rows: DataFrame,
    allowed_fields: Sequence[str],
    parent_paths: Sequence[Sequence[str]],
) -> Column | None:
    """Build a struct of the allowed fields, each from the first of `parent_paths` containing it.

    Fields not found under any path are omitted. Return None if no fields are found.
    """
    resolved = {
        name: first_existing_column(rows, *([*parent, name] for parent in parent_paths))
        for name in allowed_fields
    }
    fields = [
        column.alias(name) for name, column in resolved.items() if column is not None
    ]
    return F.struct(*fields) if fields else None


def rebuild_payload(rows: DataFrame, allowed_fields: Sequence[str]) -> DataFrame:
    """Rebuild `data` from allowed fields only, so that other segments' fields can't leak in.

    A top-level column takes precedence over a payload field of the same name. If no allowed field
    exists, `data` is dropped.
    """
    payload = build_allowed_struct(
        rows, allowed_fields, [(), ("data", "struct"), ("data",), ("data", "M")]
    )
    return rows.drop("data") if payload is None else rows.withColumn("data", payload)


def profile_column_completeness(
    rows: DataFrame, required_columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count non-null values per segment and column, and flag the columns to keep.

    `kept` is based on all rows. `kept_by_first_row` is based on the segment's first row only,
    showing which columns would be lost by sampling just that row.
    """
    # Project to non-null flags first, because finding the first row forces a sort-based aggregate.
    flags_sql = ", ".join(f"{_quote_path(name)} IS NOT NULL" for name in rows.columns)
    flagged = rows.selectExpr(*SEGMENT_KEY, "version", f"array({flags_sql}) AS flags")
    counts_sql = ", ".join(
        f"count_if(flags[{index}])" for index in range(len(rows.columns))
    )
    segment_stats = flagged.groupBy("segment").agg(
        F.expr(f"array({counts_sql}) AS counts"),
        F.expr("min_by(flags, struct(listing_id, version)) AS in_first_row"),
    )
    is_required = F.col("column_name").isin(SEGMENT_KEY)
    for segment, columns in required_columns.items():
        is_required |= (F.col("segment") == segment) & F.col("column_name").isin(
            *columns
        )
    return (
        segment_stats.select(
            "*", F.posexplode(F.lit(rows.columns)).alias("place", "column_name")
        )
        .withColumn("required", is_required)
        .selectExpr(
            "segment",
            "column_name",
            "counts[place] AS filled_rows",
            "required OR counts[place] > 0 AS kept",
            "required OR in_first_row[place] AS kept_by_first_row",
        )
    )


def keep_columns(rows: DataFrame, kept: Collection[str]) -> DataFrame:
    """Select the columns in `kept` in schema order, excluding NullType columns."""
    return drop_void_columns(
        rows.selectExpr(*(_quote_path(name) for name in rows.columns if name in kept))
    )


def profile_field_completeness(
    rows: DataFrame, group_column: str, struct_path: Sequence[str]
) -> DataFrame:
    """Count non-null values per group and struct field, and flag the fields to keep."""
    field_names = get_field_type(rows, *struct_path).names
    counts_sql = ", ".join(
        f"count({_quote_path(*struct_path, name)})" for name in field_names
    )
    return (
        rows.groupBy(group_column)
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .select("*", F.posexplode(F.lit(field_names)).alias("place", "field_name"))
        .selectExpr(
            group_column,
            "field_name",
            "counts[place] AS filled_rows",
            "counts[place] > 0 AS kept",
            "array_max(counts) > 0 AS struct_kept",
        )
    )


def select_struct_fields(
    rows: DataFrame, struct_path: Sequence[str], kept: Collection[str]
) -> DataFrame:
    """Prune a struct to the fields in `kept`, dropping any struct that ends up empty."""

    # Avoid Column.dropFields: on a nested struct, the plan size doubles with every dropped field.
    def build_projection(path: tuple[str, ...]) -> list[str]:
        fields = []
        for name in get_field_type(rows, *path).names:
            field_sql = _quote_path(*path, name)
            if len(path) == len(struct_path):
                fields += [field_sql] if name in kept else []
            elif name != struct_path[len(path)]:
                fields.append(field_sql)
            elif nested_sql := ", ".join(build_projection((*path, name))):
                fields.append(
                    f"if({field_sql} IS NULL, NULL, struct({nested_sql})) AS {_quote_path(name)}"
                )
        return fields

    return rows.selectExpr(*build_projection(()))
