"""Recursive payload cleaning: pruning, unwrapping numbers and coercing types.

Cleaning is schemaless, so a field is preserved even if it appears in only one row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column

from relist.functions.trees import (
    dumps,
    exact_number,
    is_number,
    is_integral,
    get_leaves,
    load_payload,
    loads,
    detect_and_unwrap,
    apply_udf,
)
from relist.functions.values import NUMBER_WRAPPERS

# Fields that the catalog stores as booleans, as numbers, and as free text that is never parsed.
BOOLEAN_FIELDS = ("has_garden", "has_kitchen", "has_parking_on_site", "ai_content_used")
NUMERIC_FIELDS = ("size", "parking_slots", "number_of_floors", "plot_size", "age")
FREE_TEXT_FIELDS = ("ar", "en")

# The values that each rule of `top_level_prunings` removes.
TOP_LEVEL_RULES = {"nulls": (None,), "empties": (None, {}, [])}

_NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_INTEGER_PATTERN = re.compile(r"-?[0-9]+")
_BRACE_CHUNK_PATTERN = re.compile(r"[^{}]*[{}]?")


def _prune(node: Any) -> Any:
    """Recursively drop nulls and empty containers. Return None if nothing is left."""
    if isinstance(node, dict):
        return {
            k: pruned for k, v in node.items() if (pruned := _prune(v)) is not None
        } or None
    if isinstance(node, list):
        return [
            pruned for element in node if (pruned := _prune(element)) is not None
        ] or None
    return node


def _unwrap_numbers(node: Any) -> Any:
    if isinstance(node, list):
        return [_unwrap_numbers(element) for element in node]
    if not isinstance(node, dict):
        return node
    if len(node) == 1 and (key := next(iter(node))) in NUMBER_WRAPPERS:
        return _unwrap_numbers(node[key])
    return {key: _unwrap_numbers(value) for key, value in node.items()}


def _as_integer(node: Any) -> int | None:
    if isinstance(node, dict):
        node = node["double"] if is_number(node.get("double")) else node.get("long")
    elif isinstance(node, str) and _NUMBER_PATTERN.fullmatch(node):
        node = Decimal(node)
    return int(node) if is_number(node) and -(2**63) - 1 < node < 2**63 else None


def _normalize_street(raw_value: Any) -> Any:
    """Convert a street object to the catalog format. Return any other value unchanged."""
    street = loads(raw_value) if isinstance(raw_value, str) else raw_value
    if not isinstance(street, dict):
        return raw_value
    normalized = {}
    if (width := _as_integer(street.get("Width"))) is not None:
        normalized["width"] = width
    direction = street.get("Direction")
    if isinstance(direction, str):
        normalized["direction"] = direction.lower()
    elif (
        is_number(direction)
        and -(10**38) < direction < 10**38
        and is_integral(direction)
    ):
        normalized["direction"] = str(int(direction))
    return normalized


def _split_map_entries(map_body: str) -> list[str]:
    """Split the body of a stringified map on commas, except where the next brace is a '}'."""
    entries = [""]
    for chunk in _BRACE_CHUNK_PATTERN.findall(map_body):
        first, *rest = [chunk] if chunk.endswith("}") else chunk.split(",")
        entries[-1] += first
        entries += rest
    return entries


def _parse_embedded_object(text: str) -> dict | None:
    """Parse a JSON object or a stringified map like '{a=1, b=2}'. Return None for other text."""
    if "{" not in text:
        return None
    if isinstance(parsed := loads(text), dict):
        return parsed
    if text[0] + text[-1] != "{}" or "=" not in text:
        return None
    pairs = (
        entry.split("=", 1) for entry in _split_map_entries(text[1:-1]) if "=" in entry
    )
    parsed = {key.strip(" "): value.strip(" ") for key, value in pairs}
    if "Width" in parsed and _INTEGER_PATTERN.fullmatch(
        width := parsed["Width"] or "0"
    ):
        parsed["Width"] = exact_number(width)
    return parsed


def coerce_types(node: Any, field_name: str | None = None) -> Any:
    """Coerce strings to booleans or numbers based on field name, and parse embedded objects."""
    if isinstance(node, dict):
        return {key: coerce_types(value, key) for key, value in node.items()}
    if isinstance(node, list):
        return [coerce_types(element, field_name) for element in node]
    if not isinstance(node, str) or field_name in FREE_TEXT_FIELDS:
        return node
    if field_name in BOOLEAN_FIELDS and node.lower() in ("true", "false"):
        return node.lower() == "true"
    if field_name in NUMERIC_FIELDS and _NUMBER_PATTERN.fullmatch(node):
        return exact_number(node)
    parsed = _parse_embedded_object(node)
    return node if parsed is None else coerce_types(parsed)


def _unwrapped_payload(text: str) -> tuple[str, str, int | None, str | None]:
    parsed = loads(text, invalid=...)
    shape, node = ("broken", None) if parsed is ... else detect_and_unwrap(parsed)
    if node is None:
        return shape, "none", None, None
    payload = text if shape == "plain" else dumps(node)
    if isinstance(node, (dict, list)):
        return shape, "object" if isinstance(node, dict) else "list", len(node), payload
    return shape, "scalar", None, payload


def _pruned_payload(text: str) -> tuple[str | None, list[str]] | None:
    node = load_payload(text)
    if not isinstance(node, (dict, list)):
        return None
    pruned = _prune(node)
    return pruned and dumps(pruned), sorted([path for path, _ in get_leaves(pruned)])


def _coerced_values(text: str) -> list[tuple]:
    return [
        (
            path,
            value if isinstance(value, str) else None,
            float(Decimal(value)) if is_number(value) else None,
            value if isinstance(value, bool) else None,
        )
        for path, value in get_leaves(coerce_types(load_payload(text)))
    ]


def _catalog_attributes(text: str) -> str | None:
    node = _unwrap_numbers(_prune(load_payload(text)))
    if isinstance(node, dict) and "street" in node:
        node["street"] = _normalize_street(node["street"])
    return None if node is None else dumps(coerce_types(node))


def unwrap_payload(text: Column | str) -> Column:
    """Unwrap JSON text into struct<shape, kind, size, payload>.

    `shape` is the wrapper format and `payload` is the unwrapped content as lossless JSON.
    """
    fields = {
        "shape": pa.string(),
        "kind": pa.string(),
        "size": pa.int32(),
        "payload": pa.string(),
    }
    return apply_udf(_unwrapped_payload, pa.struct(fields), text)


def top_level_prunings(text: Column | str, rules: Sequence[str]) -> Column:
    """Prune an object payload's top-level fields with each of the given `TOP_LEVEL_RULES`.

    Returns an array with one struct<rule, data, members, removed> per rule.
    """

    def prune(text: str) -> list[tuple]:
        node, results = load_payload(text), []
        for rule in rules if isinstance(node, dict) else ():
            pruned = {k: v for k, v in node.items() if v not in TOP_LEVEL_RULES[rule]}
            data = dumps(pruned) if pruned else None
            results.append((rule, data, sorted(pruned), len(node) - len(pruned)))
        return results

    keys_type = pa.list_(pa.string())
    fields = {
        "rule": pa.string(),
        "data": pa.string(),
        "members": keys_type,
        "removed": pa.int32(),
    }
    return apply_udf(prune, pa.list_(pa.struct(fields)), text)


def prune_payload(text: Column | str) -> Column:
    """Remove nulls and empty containers from a payload.

    Returns struct<data, leaf_paths> with the pruned JSON and the paths of its scalar values, or
    null if the payload is neither an object nor a list.
    """
    return_type = pa.struct({"data": pa.string(), "leaf_paths": pa.list_(pa.string())})
    return apply_udf(_pruned_payload, return_type, text)


def extract_coerced_values(text: Column | str) -> Column:
    """Extract a payload's scalars after coercing string-encoded booleans, numbers and objects."""
    element_type = pa.struct(
        {
            "path": pa.string(),
            "text_value": pa.string(),
            "number_value": pa.float64(),
            "flag_value": pa.bool_(),
        }
    )
    return apply_udf(_coerced_values, pa.list_(element_type), text)


def normalize_attributes(text: Column | str) -> Column:
    """Convert an ATTRIBUTES payload to the catalog format.

    Prunes nulls and empty containers, unwraps numbers, normalizes the street and coerces types,
    in that order.
    """
    return apply_udf(_catalog_attributes, pa.string(), text)
