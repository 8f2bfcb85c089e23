"""Parse the loosely typed JSON in a `data` column using native Spark SQL expressions.

Upstream producers use inconsistent formats. A payload may be wrapped
(`{"struct": ..., "array": ...}`), numbers arrive as `12`, `"12"` or `{"long": 12}`, and objects
and lists may be JSON-encoded strings. A fixed schema can't distinguish these formats and would drop
or misread values. `read_payload` parses the text once into VARIANTs and extracts typed values
according to a *shape*:

    read_payload("data", {"type": TEXT, "amounts": {"sale": BIGINT}, "tags": [TEXT]})

A dict reads an object as a struct, a one-element list reads a list as an array, and TEXT, BOOLEAN,
DOUBLE, BIGINT, INT, LENGTH and RAW read single values. A dotted path like "title.en" selects a
nested field and returns it as `title_en`. Missing or mismatched values become null without
affecting other fields.

For duplicate keys, the last value is used; see `relist.session.allow_duplicate_json_keys`.

Expressions are built as SQL strings because a shape with forty fields would otherwise take
thousands of Py4J calls just to construct.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import TypeAlias

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from relist.session import allow_duplicate_json_keys

Reader: TypeAlias = Callable[[str], str]
Shape: TypeAlias = "Reader | dict[str, Shape] | list[Shape]"

# Spark builds VARIANTs recursively, so limit the input nesting depth. No shape is this deep.
_MAX_DEPTH = 200
_UNLIMITED = 2**31 - 1

_WRAPPER_FIELDS = ("struct", "array")

# Spark's parsers stop after the first value and ignore trailing garbage. To detect it, wrap the
# input in an array followed by a random sentinel, and require the sentinel to be the next element.
_SENTINEL = f"s{secrets.token_hex(8)}"

# Matches a run of JSON text with no brackets or braces outside string literals.
_NON_BRACKET_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++)++'


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_number(text: str, data_type: str) -> str:
    """Build SQL that parses a plain decimal string like -12.5 as a double or truncated integer."""
    suffix_pattern = r"(\.\d+)?\z" if data_type == "double" else r"(?=(\.\d+)?\z)"
    return (
        rf"try_cast(regexp_substr({text}, r'\A-?\d+{suffix_pattern}') AS {data_type})"
    )


def _try_parse_json(text: str, data_type: str) -> str:
    """Build SQL that parses JSON as `data_type`, or yields null if invalid or of another type."""
    parsed = f"""try_parse_json(concat('[', {text}, ',"{_SENTINEL}"]'))"""
    is_valid = f"try_variant_get(frame, '$[1]', 'string') = '{_SENTINEL}'"
    value = f"try_variant_get(frame, '$[0]', '{data_type}')"
    return let("frame", parsed, f"if({is_valid}, {value}, NULL)")


def _from_json(text: str, schema: str, max_depth: int = _UNLIMITED) -> str:
    return f"""from_json({text}, '{schema}', map(
        'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'maxNumLen', '{_UNLIMITED}', 'maxNestingDepth', '{max_depth}',
        'columnNameOfCorruptRecord', 'rejected'))"""


def _struct_type(fields: Iterable[str]) -> str:
    return (
        "struct<"
        + ",".join(f"`{name}`:variant" for name in dict.fromkeys(fields))
        + ">"
    )


def _cast_variant(value: str, data_type: str) -> str:
    """Build SQL that casts a VARIANT to `data_type`, parsing JSON-encoded strings as needed."""
    text = f"cast({value} AS string)"
    # Only parse strings that look like JSON, to avoid the cost of an exception per plain string.
    json_candidate = rf"regexp_substr({text}, r'(?s)\A\s*[\[{{].*')"
    return f"coalesce(try_cast({value} AS {data_type}), {_try_parse_json(json_candidate, data_type)})"


def _is_not_null(value: str) -> str:
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def _truncate_depth(text: str) -> str:
    """Build SQL that truncates valid JSON nested beyond `_MAX_DEPTH` by emptying deeper levels."""
    delta = "CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END"
    next_text = f"if(cut.depth + least({delta}, 0) < {_MAX_DEPTH}, concat(cut.text, token), cut.text)"
    truncated = f"""aggregate(
        regexp_extract_all({text}, r'(?s){_NON_BRACKET_PATTERN}|.', 0), struct(0 AS depth, '' AS text),
        (cut, token) -> struct(cut.depth + {delta} AS depth, {next_text} AS text)).text"""
    syntax_check = _from_json(f"""concat('{{"v":', {text}, '}}')""", "rejected string")
    return f"if(length({text}) > {_MAX_DEPTH} AND {syntax_check}.rejected IS NULL, {truncated}, NULL)"


def _parse_root(text: str, fields: Iterable[str] | None = None) -> str:
    """Build SQL that parses JSON as a VARIANT, or as a struct of the given `fields`.

    Accepts any nesting depth and number length. Parsing only the given fields is twice as fast.
    """
    data_type = "variant" if fields is None else _struct_type([*fields, _SENTINEL])
    sentinel = f"get(frame.{_SENTINEL}, 1)"
    sentinel = (
        f"try_variant_get({sentinel}, '$.{_SENTINEL}')"
        if fields is None
        else f"{sentinel}.{_SENTINEL}"
    )

    def parse(source: str) -> str:
        wrapped = (
            f"""concat('{{"{_SENTINEL}":[', {source}, ',{{"{_SENTINEL}":0}}]}}')"""
        )
        parsed = _from_json(
            wrapped, f"{_SENTINEL} array<{data_type}>, rejected string", _MAX_DEPTH + 2
        )
        is_valid = f"frame.rejected IS NULL AND {sentinel} IS NOT NULL"
        return let("frame", parsed, f"if({is_valid}, frame.{_SENTINEL}[0], NULL)")

    return f"coalesce({parse(text)}, {parse(_truncate_depth(text))})"


def _unwrap_root(fallback: str, data_type: str) -> str:
    """Build SQL that unwraps the `root` struct, or yields `fallback` if it is not a wrapper."""
    content = f"if({_is_not_null('root.struct')}, root.struct, root.array)"
    text = "cast(content AS string)"
    parse_attempts = f"{_try_parse_json(text, data_type)}, {_try_parse_json(_truncate_depth(text), data_type)}"
    unwrapped = let(
        "content",
        content,
        f"coalesce(try_cast(content AS {data_type}), {parse_attempts})",
    )
    return f"if(root.struct IS NULL AND root.array IS NULL, {fallback}, {unwrapped})"


def _payload_elements(text: str) -> str:
    root = f"try_cast(whole AS {_struct_type(_WRAPPER_FIELDS)})"
    elements = _unwrap_root("try_cast(whole AS array<variant>)", "array<variant>")
    return let("whole", _parse_root(text), let("root", root, elements))


def _payload_fields(text: str, fields: Iterable[str]) -> str:
    fields = [*fields, *_WRAPPER_FIELDS, _SENTINEL]
    return let(
        "root", _parse_root(text, fields), _unwrap_root("root", _struct_type(fields))
    )


def _read_text(value: str) -> str:
    variant_type = f"schema_of_variant({value})"
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN {variant_type} IN ('STRING', 'BIGINT') OR {variant_type} LIKE 'DECIMAL(%,0)'
            THEN cast({value} AS string)
        WHEN {variant_type} = 'DOUBLE' AND cast({value} AS double) % 1D = 0D
            THEN cast(try_cast({value} AS decimal(38, 0)) AS string)
    END"""


def _read_boolean(value: str) -> str:
    return f"map('true', true, 'false', false)[lower(cast({value} AS string))]"


def _read_number(data_type: str, value: str) -> str:
    def when_numeric(expr: str) -> str:
        variant_type = f"substring_index(schema_of_variant({expr}), '(', 1)"
        return f"WHEN {variant_type} IN ('BIGINT', 'DECIMAL', 'DOUBLE') THEN try_cast({expr} AS {data_type})"

    wrapper = f"try_cast({value} AS struct<double:variant,long:variant>)"
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        {when_numeric(value)} {when_numeric(wrapper + ".double")} {when_numeric(wrapper + ".long")}
        ELSE {_parse_number(f"cast({value} AS string)", data_type)}
    END"""


def _read_length(value: str) -> str:
    return f"array_size({_cast_variant(value, 'array<struct< >>')})"


def _read_raw(value: str) -> str:
    return f"if(is_variant_null({value}), NULL, {value})"


# Reads a string unchanged, or an integral number as a string.
TEXT: Reader = _read_text
# Reads a boolean, or the string "true" or "false" (case-insensitive).
BOOLEAN: Reader = _read_boolean
# Reads a number, a plain decimal string, or a wrapper's `double` field, falling back to `long`.
DOUBLE: Reader = partial(_read_number, "double")
# Like DOUBLE, but truncated to an integer; null on overflow.
BIGINT: Reader = partial(_read_number, "bigint")
INT: Reader = partial(_read_number, "int")
# Reads the length of a list without reading its elements.
LENGTH: Reader = _read_length
# Reads the raw VARIANT, converting JSON null to SQL null.
RAW: Reader = _read_raw


def _top_level_fields(shape: dict) -> list[str]:
    return [path.partition(".")[0] for path in shape]


def _read_value(value: str, shape: Shape) -> str:
    if callable(shape):
        return shape(value)
    data_type = (
        "array<variant>"
        if isinstance(shape, list)
        else _struct_type(_top_level_fields(shape))
    )
    return _read_container(_cast_variant(value, data_type), shape)


def _get_field(path: str) -> str:
    """Build SQL that extracts the VARIANT at a dotted path in the `members` struct."""
    first, *rest = path.split(".")
    value = f"members.`{first}`"
    for name in rest:
        value = f"{_cast_variant(value, _struct_type([name]))}.`{name}`"
    return value


def _read_container(container: str, shape: dict | list) -> str:
    if isinstance(shape, list):
        return f"transform({container}, value -> {_read_value('value', shape[0])})"
    # Group fields with the same shape into an array so their reader appears only once in the plan.
    paths_by_reader = defaultdict(list)
    for path, field_shape in shape.items():
        paths_by_reader[_read_value("value", field_shape)].append(path)
    array_exprs, field_exprs = [], {}
    for ordinal, (reader, paths) in enumerate(paths_by_reader.items(), start=1):
        array_exprs.append(
            f"transform(array({', '.join(map(_get_field, paths))}), value -> {reader})"
        )
        field_exprs |= {
            path: f"lists.col{ordinal}[{index}]" for index, path in enumerate(paths)
        }
    fields = ", ".join(f"{field_exprs[path]} AS `{field_name(path)}`" for path in shape)
    struct_expr = let("lists", f"struct({', '.join(array_exprs)})", f"struct({fields})")
    return let("members", container, f"if(members IS NULL, NULL, {struct_expr})")


def field_name(path: str) -> str:
    """Return the output struct field name for a dotted path in a shape."""
    return path.replace(".", "_")


def read_payload(text: str, shape: dict | list) -> Column:
    """Parse the payload in `text` (a column name or SQL expression) as a typed struct or array."""
    allow_duplicate_json_keys(SparkSession.active())
    if isinstance(shape, list):
        return F.expr(_read_container(_payload_elements(text), shape))
    return F.expr(
        _read_container(_payload_fields(text, _top_level_fields(shape)), shape)
    )


def read_value(value: str, shape: Shape) -> Column:
    """Read a VARIANT column, such as a RAW field, according to `shape`."""
    return F.expr(_read_value(value, shape))


def prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown through an expensive column used in a later filter or join.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse every payload again. It can't push the filter below a generator.
    """
    return F.explode(F.array(column))
