"""Column helpers for typed values: collections, hashes, number wrappers and percentages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Field names that typed exports use to wrap numeric values.
NUMBER_WRAPPERS = ("double", "long", "int", "float", "short", "byte")

# Keys whose hashes change even when the listing doesn't; excluded from the catalog.
VOLATILE_HASH_KEYS = ("media", "quality_score", "compliance")


def struct_of(fields: Mapping[str, str]) -> Column:
    """Build a struct from a mapping of field names to SQL expressions."""
    return F.expr(
        f"struct({', '.join(f'{sql} AS `{name}`' for name, sql in fields.items())})"
    )


def to_compact_json(value: Column | str) -> Column:
    """Serialize to compact JSON, omitting null fields regardless of the session config."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def null_if_empty(collection: Column | str) -> Column:
    """Replace an empty array or map with null, evaluating the input only once."""
    return F.get(F.filter(F.array(collection), lambda value: F.size(value) > 0), 0)


def stable_hashes(hashes: str) -> Column:
    """Remove the volatile keys from a map of content hashes."""
    return F.expr(
        f"map_filter({hashes}, (topic, digest) -> topic NOT IN {VOLATILE_HASH_KEYS})"
    )


def encode_base64(binary: Column) -> Column:
    """Encode as padded base64, removing the MIME line breaks Spark adds to long values."""
    return F.replace(F.base64(binary), F.lit("\r\n"))


def unwrap_numbers(value: Column, data_type: DataType) -> Column:
    """Recursively replace single-field number wrapper structs with the value they wrap."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: unwrap_numbers(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: unwrap_numbers(item, data_type.valueType)
        )
    if not isinstance(data_type, StructType):
        return value
    fields = {
        field.name: unwrap_numbers(value[field.name], field.dataType)
        for field in data_type
    }
    if len(fields) == 1 and data_type.names[0] in NUMBER_WRAPPERS:
        return fields[data_type.names[0]]
    return F.when(
        value.isNotNull(), F.struct(*(v.alias(name) for name, v in fields.items()))
    )


def resolve_number_choice(choice_col: str, whole: bool = False) -> Column:
    """Coalesce a struct of `long` and `double` to a bigint if `whole`, otherwise to a double.

    The field that already has the target type takes precedence.
    """
    if whole:
        return F.expr(
            f"coalesce({choice_col}.long, try_cast({choice_col}.double AS bigint))"
        )
    return F.expr(f"coalesce({choice_col}.double, cast({choice_col}.long AS double))")


def percentage(part: str, whole: str) -> Column:
    """Return 100 * part / whole rounded half up to two decimals, or 0 if `whole` is 0.

    Integer arithmetic avoids double rounding when the quotient is just below a midpoint.
    """
    basis_points = f"(20000 * ({part}) + ({whole})) div (2 * nullif({whole}, 0))"
    return F.expr(f"cast(coalesce({basis_points}, 0) * 0.01 AS decimal(5, 2))")
