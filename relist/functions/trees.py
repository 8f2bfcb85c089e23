"""Walking JSON of unknown depth, which is the one thing Spark's expressions can't do.

A short recursion runs over one value at a time, in Arrow batches, with no limit on depth or digits.
Members at known paths are read in the JVM instead; see `relist.functions.payloads`.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# An escaped backslash, an escaped surrogate pair or, in the group, half of a pair on its own.
_SURROGATES = re.compile(
    r"\\\\|\\ud[89ab]\w\w\\ud[c-f]\w\w|(\\ud[89a-f][0-9a-f]{2})", re.I
)
_ENCODER = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"))


def register_module_by_value(function: Callable) -> None:
    """Send a function's module along with it, so that executors need not have this package."""
    for module in (__package__, function.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])


@contextmanager
def any_depth() -> Iterator[None]:
    """Lift the limit on recursion. Calls between Python functions take heap space, not stack."""
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**31 - 1)
    try:
        yield
    finally:
        sys.setrecursionlimit(limit)


def apply_udf(
    function: Callable[[str], Any], returns: pa.DataType, text: Column | str
) -> Column:
    """Apply `function` to every non-null text."""
    register_module_by_value(function)

    def batch(texts: pa.Array) -> pa.Array:
        with any_depth():
            results = [
                None if each is None else function(each) for each in texts.to_pylist()
            ]
        return pa.array(results, returns)

    batch.__name__ = function.__name__.lstrip("_")
    return F.arrow_udf(batch, from_arrow_type(returns))(text)


class _Boundless(Decimal):
    """A numeral whose exponent no Decimal can hold: zero or infinite, but written as it came."""

    def __new__(cls, numeral: str) -> _Boundless:
        number = Decimal.__new__(cls, float(numeral))
        number.numeral = numeral
        return number

    def __str__(self) -> str:
        return self.numeral


def exact_number(numeral: str) -> int | float | Decimal:
    """A numeral as the cheapest Python number that writes back without losing a digit."""
    if len(numeral) < 40 and numeral.lstrip("-").isdigit():
        return int(numeral)
    try:
        return float(numeral) if repr(float(numeral)) == numeral else Decimal(numeral)
    except ArithmeticError:
        return _Boundless(numeral)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def loads(text: str, invalid: Any = None) -> Any:
    """Strict JSON with exact numbers, or else `invalid`. Half a surrogate pair becomes '?'."""
    if "\\ud" in text or "\\uD" in text:
        text = _SURROGATES.sub(lambda found: "?" if found[1] else found[0], text)
    decoder = json.JSONDecoder(
        parse_float=exact_number, parse_int=exact_number, parse_constant=_refuse
    )
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            # The fast scanner is written in C and has run out of stack.
            decoder.scan_once = py_make_scanner(decoder)
            return decoder.decode(text)
    except ValueError:
        return invalid


def dumps(node: Any) -> str:
    """Compact JSON. Only a Decimal or very deep nesting leaves the fast built-in encoder."""
    try:
        return _ENCODER.encode(node)
    except (TypeError, RecursionError):
        pieces: list[str] = []
        _encode_node(node, pieces)
        return "".join(pieces)


def _encode_node(node: Any, pieces: list[str]) -> None:
    if not isinstance(node, (dict, list)):
        pieces.append(str(node) if isinstance(node, Decimal) else _ENCODER.encode(node))
        return
    opening, closing = "{}" if isinstance(node, dict) else "[]"
    pieces.append(opening)
    for place, child in enumerate(node):
        pieces.append("," if place else "")
        if isinstance(node, dict):
            pieces.append(_ENCODER.encode(child) + ":")
            child = node[child]
        _encode_node(child, pieces)
    pieces.append(closing)


def detect_and_unwrap(node: Any) -> tuple[str, Any]:
    """How parsed JSON holds its payload (struct, struct_text, array, hollow or plain), and that."""
    if not (isinstance(node, dict) and ("struct" in node or "array" in node)):
        return "plain", node
    form = "array" if node.get("struct") is None else "struct"
    if (content := node.get(form)) is None:
        return "hollow", None
    if isinstance(content, str):
        return "struct_text" if form == "struct" else form, loads(content)
    return form, content


def load_payload(text: str) -> Any:
    """The payload of a `data` text, freed from its wrapper; None if it has none."""
    return detect_and_unwrap(loads(text))[1]


def is_number(node: Any) -> bool:
    return type(node) in (int, float, Decimal, _Boundless)


def is_integral(number: int | float | Decimal) -> bool:
    if isinstance(number, Decimal):
        return number == number.to_integral_value()
    return number == int(number)


def _pointer_segment(name: str) -> str:
    """What a member adds to a JSON Pointer."""
    return "/" + name.replace("~", "~0").replace("/", "~1")


def get_leaves(node: Any) -> list[tuple[str, Any]]:
    """Every non-null scalar with its JSON Pointer."""
    found: list[tuple[str, Any]] = []
    _collect_leaves(node, [], found)
    return found


def _collect_leaves(node: Any, steps: list[str], found: list[tuple[str, Any]]) -> None:
    if not isinstance(node, (dict, list)):
        if node is not None:
            found.append(("".join(steps), node))
        return
    for name, child in node.items() if isinstance(node, dict) else enumerate(node):
        steps.append(_pointer_segment(str(name)))
        _collect_leaves(child, steps, found)
        steps.pop()


_JSON_TYPE_NAMES = {
    dict: "object",
    list: "list",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def _collect_types(node: Any, path: str, found: set[tuple[str, str]]) -> None:
    if (
        isinstance(node, str)
        and node.startswith(("{", "["))
        and (held := loads(node)) is not None
    ):
        node = held
    if path:
        found.add(
            (
                path,
                _JSON_TYPE_NAMES.get(type(node))
                or ("integer" if is_integral(node) else "decimal"),
            )
        )
    if isinstance(node, dict):
        for name, member in node.items():
            _collect_types(member, path + _pointer_segment(name), found)
    elif isinstance(node, list):
        for element in node:
            _collect_types(element, path + "/*", found)


def path_kinds(text: str) -> set[tuple[str, str]]:
    """The (path, kind) pairs below a payload's root, with '*' for list positions.

    A string that holds a JSON object or list counts as that object or list.
    """
    found: set[tuple[str, str]] = set()
    _collect_types(load_payload(text), "", found)
    return found
