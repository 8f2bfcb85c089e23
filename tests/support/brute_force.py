"""Pure Python reference implementations for results SQL can't express. They share no code with the jobs."""

import base64
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

NOW = "2025-07-01T00:00:00Z"
ENVELOPE = {"country": "ae", "updated_at": NOW, "version": 1751328000000000000}
NUMBER_PATTERN = re.compile(r"-?\d+(\.\d+)?", re.ASCII)
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)
INVALID = object()


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse(text, invalid=None):
    try:
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except (TypeError, ValueError):
        return invalid


def payload(text):
    value = parse(text)
    if isinstance(value, dict) and value.keys() & {"struct", "array"}:
        value = first(value.get("struct"), value.get("array"))
        return parse(value) if isinstance(value, str) else value
    return value


def first(*values):
    return next((value for value in values if value is not None), None)


def parse_as(value, kind):
    value = parse(value) if isinstance(value, str) else value
    return value if isinstance(value, kind) else None


def at(root, path):
    value = root if isinstance(root, dict) else None
    for name in path.split("."):
        value = (parse_as(value, dict) or {}).get(name)
    return value


def text(value):
    if isinstance(value, Decimal) and value == int(value):
        return str(int(value))
    return value if isinstance(value, str) else None


def flag(value):
    if isinstance(value, str):
        return {"true": True, "false": False}.get(value.lower())
    return value if isinstance(value, bool) else None


def number(value):
    if isinstance(value, str):
        return Decimal(value) if NUMBER_PATTERN.fullmatch(value) else None
    candidates = (
        [value.get("double"), value.get("long")] if isinstance(value, dict) else [value]
    )
    return next(
        (candidate for candidate in candidates if isinstance(candidate, Decimal)), None
    )


def double(value):
    return None if number(value) is None else float(number(value))


def integer(value, bits=64):
    truncated = None if number(value) is None else int(number(value))
    return (
        truncated
        if truncated is not None and -(2 ** (bits - 1)) <= truncated < 2 ** (bits - 1)
        else None
    )


def _recency_key(row):
    timestamp = first(row["updated_at"], row["created_at"], "")
    try:
        return (
            datetime.fromisoformat(
                timestamp if TIMESTAMP_PATTERN.fullmatch(timestamp) else ""
            ),
            row["version"],
        )
    except ValueError:
        return datetime.min.replace(tzinfo=UTC), row["version"]


def current_rows(data_dir, name=None):
    rows = sorted(table(data_dir, "listing_segments"), key=_recency_key)
    latest = {(row["listing_id"], row["segment"]): row for row in rows}
    return [
        row
        for row in latest.values()
        if name is None or row["segment"] == f"SEGMENT#{name}"
    ]


def select_fields(row, names):
    return {name: row[name] for name in names.split()}


def child_items(value):
    if isinstance(value, dict):
        return [(k.replace("~", "~0").replace("/", "~1"), v) for k, v in value.items()]
    return list(enumerate(value)) if isinstance(value, list) else []


def flatten_scalars(value):
    scalars, stack = {}, [("", value)]
    while stack:
        path, node = stack.pop()
        stack += [(f"{path}/{name}", child) for name, child in child_items(node)]
        if node is not None and not isinstance(node, (dict, list)):
            scalars[path] = node
    return scalars


def transform_bottom_up(value, rule):
    """Apply a rule to every node, from the leaves up."""
    if isinstance(value, dict):
        value = {
            name: transform_bottom_up(member, rule) for name, member in value.items()
        }
    elif isinstance(value, list):
        value = [transform_bottom_up(element, rule) for element in value]
    return rule(value)


def is_null_or_empty(value):
    return value is None or value == {} or value == []


def without_hollow(node):
    if isinstance(node, dict):
        return {
            name: member
            for name, member in node.items()
            if not is_null_or_empty(member)
        }
    return (
        [element for element in node if not is_null_or_empty(element)]
        if isinstance(node, list)
        else node
    )


def without_null_members(node):
    return (
        {k: v for k, v in node.items() if v is not None}
        if isinstance(node, dict)
        else node
    )


def pruned(value):
    value = transform_bottom_up(value, without_hollow)
    return None if is_null_or_empty(value) else value


def coerce_types(value, name=None):
    if isinstance(value, dict):
        return {key: coerce_types(member, key) for key, member in value.items()}
    if isinstance(value, list):
        return [coerce_types(element, name) for element in value]
    if not isinstance(value, str) or name in ("ar", "en"):
        return value
    boolean_fields = (
        "has_garden",
        "has_kitchen",
        "has_parking_on_site",
        "ai_content_used",
    )
    numeric_fields = ("size", "parking_slots", "number_of_floors", "plot_size", "age")
    parsed_map = None
    if value.startswith("{") and value.endswith("}") and "=" in value:
        entries, in_braces = [""], False
        for char in reversed(value[1:-1]):
            in_braces = char == "}" or (in_braces and char != "{")
            is_delimiter = char == "," and not in_braces
            entries[:1] = ["", entries[0]] if is_delimiter else [char + entries[0]]
        pairs = [entry.partition("=") for entry in entries]
        parsed_map = {
            key.strip(" "): raw_value.strip(" ")
            for key, separator, raw_value in pairs
            if separator
        }
        if re.fullmatch(r"(-?[0-9]+)?", parsed_map.get("Width", "none")):
            parsed_map["Width"] = Decimal(parsed_map["Width"] or 0)
    return first(
        flag(value) if name in boolean_fields else None,
        number(value) if name in numeric_fields else None,
        coerce_types(first(parse_as(value, dict), parsed_map)),
        value,
    )


def unwrap_payloads(data_dir):
    for row in current_rows(data_dir):
        if row["data"] is None:
            continue
        parsed = parse(row["data"], INVALID)
        value = payload(row["data"])
        members = parsed if isinstance(parsed, dict) else {}
        shapes = {
            "broken": parsed is INVALID,
            "struct_text": isinstance(members.get("struct"), str),
            "struct": members.get("struct") is not None,
            "array": members.get("array") is not None,
            "hollow": "struct" in members or "array" in members,
            "plain": True,
        }
        yield select_fields(row, "listing_id segment") | {
            "shape": next(shape for shape, applies in shapes.items() if applies),
            "kind": {dict: "object", list: "list", type(None): "none"}.get(
                type(value), "scalar"
            ),
            "size": len(value) if isinstance(value, (dict, list)) else None,
            "payload": value,
        }


def prune_payload_deep(data_dir):
    for row in current_rows(data_dir):
        if isinstance(value := payload(row["data"]), (dict, list)):
            pruned_value = pruned(value)
            paths = sorted(flatten_scalars(pruned_value))
            yield select_fields(row, "listing_id segment") | {
                "data": pruned_value,
                "leaf_paths": paths,
            }


def prune_payload_top_level(data_dir):
    for row in current_rows(data_dir):
        if isinstance(value := payload(row["data"]), dict):
            for rule, prune in (
                ("nulls", without_null_members),
                ("empties", without_hollow),
            ):
                pruned_value = prune(value)
                yield select_fields(row, "listing_id segment") | {
                    "rule": rule,
                    "data": pruned_value or None,
                    "members": sorted(pruned_value),
                    "removed": len(value) - len(pruned_value),
                }


def coerce_for_write(data_dir):
    for row in current_rows(data_dir, "ATTRIBUTES"):
        for path, value in flatten_scalars(coerce_types(payload(row["data"]))).items():
            yield {
                "listing_id": row["listing_id"],
                "path": path,
                "text_value": value if isinstance(value, str) else None,
                "number_value": float(value) if isinstance(value, Decimal) else None,
                "flag_value": value if isinstance(value, bool) else None,
            }


def payload_union_schema(data_dir):
    type_names = {
        dict: "object",
        list: "list",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    row_counts = Counter()
    for row in table(data_dir, "listing_segments"):
        schema_entries, stack = set(), [("", payload(row["data"]))]
        while stack:
            path, node = stack.pop()
            if isinstance(node, str) and node[:1] in ("{", "["):
                node = parse(node, node)
            kind = type_names.get(type(node)) or (
                "integer" if text(node) else "decimal"
            )
            schema_entries.add((row["segment"], path, kind))
            for name, child in child_items(node):
                stack.append(
                    (f"{path}/{'*' if isinstance(node, list) else name}", child)
                )
        row_counts.update(entry for entry in schema_entries if entry[1])
    type_counts = Counter(
        (segment, path) for segment, path, kind in row_counts if kind != "null"
    )
    for (segment, path, kind), row_count in row_counts.items():
        conflict = type_counts[segment, path] > 1
        yield dict(
            segment=segment,
            path=path,
            kind=kind,
            row_count=row_count,
            conflict=conflict,
        )


def migrate_attributes(data_dir):
    def unwrap_number(node):
        wrappers = {"double", "long", "int", "float", "short", "byte"}
        is_wrapper = (
            isinstance(node, dict) and len(node) == 1 and node.keys() <= wrappers
        )
        return next(iter(node.values())) if is_wrapper else node

    for row in current_rows(data_dir, "ATTRIBUTES"):
        value = transform_bottom_up(pruned(payload(row["data"])), unwrap_number)
        if (street := parse_as(at(value, "street"), dict)) is not None:
            direction = text(street.get("Direction"))
            value["street"] = without_null_members(
                {
                    "width": integer(street.get("Width")),
                    "direction": direction and direction.lower(),
                }
            )
        value = transform_bottom_up(
            coerce_types(value),
            lambda node: Decimal(node) if type(node) is int else node,
        )
        yield select_fields(
            row, "segment bathrooms bedrooms category type created_at updated_at"
        ) | {
            "catalog_id": "AE#" + row["listing_id"],
            "data": value,
            "members": sorted(value) if isinstance(value, dict) else [],
            "size": double(at(value, "size")),
            "street_width": integer(at(value, "street.width")),
            "street_direction": text(at(value, "street.direction")),
            "title_en": text(at(value, "title.en")),
        }


def _decode_typed_value(typed_value):
    """Decode a DynamoDB typed value into nested (kind, text) pairs."""
    if not isinstance(typed_value, dict) or len(typed_value) != 1:
        return None
    [(tag, value)] = typed_value.items()
    if tag == "M" and isinstance(value, dict):
        return {name: _decode_typed_value(member) for name, member in value.items()}
    if tag == "L" and isinstance(value, list):
        return [_decode_typed_value(element) for element in value]
    if (
        tag == "SS"
        and isinstance(value, list)
        and {type(element) for element in value} <= {str}
    ):
        return [("string", element) for element in value]
    if tag == "N" and isinstance(value, str) and NUMBER_PATTERN.fullmatch(value):
        integer_text = text(Decimal(value))
        return (
            ("integer", integer_text)
            if integer_text
            else ("decimal", f"{Decimal(value):f}".rstrip("0"))
        )
    kinds = {("S", str): "string", ("B", str): "binary", ("BOOL", bool): "boolean"}
    kind = kinds.get((tag, type(value)))
    return kind and (kind, value if isinstance(value, str) else json.dumps(value))


def _parse_export_item(line):
    body = parse(line["body"])
    return (
        _decode_typed_value({"M": body.get("Item")}) if isinstance(body, dict) else None
    )


def decode_typed_items(data_dir):
    for line in table(data_dir, "export_lines"):
        for path, (kind, value) in flatten_scalars(_parse_export_item(line)).items():
            yield {
                "line_id": line["line_id"],
                "path": path,
                "kind": kind,
                "value": value,
            }


def _load_export_lines(data_dir):
    def to_python_value(node):
        if not isinstance(node, tuple):
            return node
        return node[1] if node[0] in ("string", "binary") else parse(node[1])

    for line in table(data_dir, "export_lines"):
        item = _parse_export_item(line)
        scalars = {
            name: pair for name, pair in (item or {}).items() if isinstance(pair, tuple)
        }
        strings = {
            name: value for name, (kind, value) in scalars.items() if kind == "string"
        }
        version = to_python_value(scalars.get("version"))
        row = {
            "line_id": line["line_id"],
            "listing_id": strings.get("listing_id") or None,
            "segment": strings.get("segment") or strings.get("SK") or None,
            "version": integer(version) if isinstance(version, Decimal) else None,
            **{
                name: strings.get(name)
                for name in ("client_id", "created_at", "updated_at")
            },
            "state_type": strings.get("state_type"),
            "data": transform_bottom_up((item or {}).get("data"), to_python_value),
        }
        statuses = {
            "bad_json": parse(line["body"], INVALID) is INVALID,
            "no_item": item is None,
            "no_key": not (row["listing_id"] and row["segment"]),
            "ok": True,
        }
        yield row | {
            "status": next(status for status, applies in statuses.items() if applies)
        }


def ingest_export_lines(data_dir):
    for row in _load_export_lines(data_dir):
        del row["state_type"]
        yield row


def _load_state_mapping(data_dir):
    return {
        row["source_state"]: row["catalog_state"]
        for row in table(data_dir, "state_map")
    }


def _to_lossless_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{to_compact_json(k)}:{_to_lossless_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_lossless_json, value)) + "]"
    return str(value) if isinstance(value, Decimal) else to_compact_json(value)


def migrate_export_country(data_dir):
    def sort_key(row):
        return _recency_key(row)[0], first(row["version"], -(2**64)), row["line_id"]

    segment_pattern = "SEGMENT#(AMENITIES|ATTRIBUTES|DESCRIPTION|PRICE|METADATA|STATE)"
    valid_rows = [row for row in _load_export_lines(data_dir) if row["status"] == "ok"]
    latest = {
        (row["listing_id"], row["segment"]): row
        for row in sorted(valid_rows, key=sort_key)
    }
    state_mapping = _load_state_mapping(data_dir)
    for (listing_id, segment), row in latest.items():
        if re.fullmatch(segment_pattern, segment):
            state = _build_state_field(
                row | {"data": _to_lossless_json(row["data"])}, state_mapping
            )["type"]
            yield select_fields(row, "segment line_id updated_at client_id") | {
                "catalog_id": "BH#" + listing_id,
                "state_type": state if segment == "SEGMENT#STATE" else None,
            }


def export_catalog_items(data_dir):
    def add_type_tag(node):
        if is_null_or_empty(node):
            return {dict: "M", list: "L"}.get(type(node), "NULL"), None
        if isinstance(node, bool):
            return "BOOL", json.dumps(node)
        if isinstance(node, (int, Decimal)):
            return "N", text(Decimal(node)) or f"{node:f}".rstrip("0")
        return ("S", node) if isinstance(node, str) else node

    for row in table(data_dir, "catalog_segments"):
        if row["catalog_id"].startswith("AE#"):
            item = without_null_members(row)
            item |= {
                name: dict(item[name])
                for name in item.keys() & {"description", "hashes"}
            }
            if isinstance(parsed := parse(row["data"]), (dict, list)):
                item["data"] = parsed
            for path, (tag, value) in flatten_scalars(
                transform_bottom_up(coerce_types(item), add_type_tag)
            ).items():
                yield select_fields(row, "catalog_id segment") | {
                    "path": path,
                    "tag": tag,
                    "value": value,
                }


def to_compact_json(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def stringify_complex_columns(data_dir):
    def to_json_value(value, kind):
        if value is None:
            return None
        if pa.types.is_struct(kind):
            return without_null_members(
                {f.name: to_json_value(value[f.name], f.type) for f in kind}
            )
        if pa.types.is_map(kind):
            return {key: to_json_value(item, kind.item_type) for key, item in value}
        if pa.types.is_list(kind):
            return [to_json_value(element, kind.value_type) for element in value]
        return base64.b64encode(value).decode() if isinstance(value, bytes) else value

    def serialize(value, kind):
        # JSON allows several exponent formats: Python writes 1e+300, while the JVM writes 1.0E300.
        return re.sub(
            r'(?<="double":\d)e\+', ".0E", to_compact_json(to_json_value(value, kind))
        )

    source = pq.read_table(f"{data_dir}/legacy_segments.parquet")
    for row in source.to_pylist():
        yield select_fields(row, "listing_id sk quality_score") | {
            name: row[name] and serialize(row[name], source.schema.field(name).type)
            for name in ("description", "data", "hashes")
        }


def _build_image(raw_image):
    image = parse_as(raw_image, dict)
    if (original_url := text(at(image, "original.url"))) is None:
        return None
    watermarked = {"url": first(text(at(image, "watermarked.url")), original_url)}
    size = {
        dimension: integer(at(image, f"original.{dimension}"), 32)
        for dimension in ("height", "width")
    }
    return {
        "original": {"url": original_url},
        "watermarked": watermarked,
        "source": {"url": first(text(at(image, "source.url")), original_url)},
        "sizes": dict.fromkeys(
            ("full", "medium", "mobile", "small", "thumbnail"),
            size | {"jpg": watermarked, "webp": watermarked},
        ),
    }


def build_media_body(row, trace_id):
    body = select_fields(row, "client_id version") | {
        "audit": {
            "event": first(row["created_at"], NOW),
            "aggregator": NOW,
            "trace_id": trace_id,
        },
        "country": "ae",
        "id": row["listing_id"],
        "createdAt": row["created_at"],
        "videos": {},
        "images": [
            _build_image(image)
            for image in parse_as(at(payload(row["data"]), "images"), list) or []
        ],
    }
    return transform_bottom_up(body, without_null_members)


def publish_media_documents(data_dir):
    for row in current_rows(data_dir, "MEDIA"):
        body = build_media_body(row, trace_id="0" * 36)
        yield ENVELOPE | {
            "pk": row["listing_id"],
            "sk": "SEGMENT#media",
            "status": "listing.media.updated",
            "image_count": len(body["images"]),
            "data_chars": len(to_compact_json(body)),
            "written": len(to_compact_json(body)) <= 400_000,
        }


def _extract_fields(root, convert, names):
    camel_names = {
        name: re.sub("_(.)", lambda match: match[1].upper(), name)
        for name in names.split()
    }
    return {
        camel_name: convert(at(root, name)) for name, camel_name in camel_names.items()
    }


def _build_attribute_fields(row):
    root = payload(row.get("data"))
    street = parse_as(at(root, "street"), dict)
    title = parse_as(at(root, "title"), dict)
    size = double(at(root, "size"))
    available_from = text(at(root, "available_from"))
    return {
        **{
            name: first(row.get(name), text(at(root, name)))
            for name in ("bathrooms", "bedrooms", "category", "type")
        },
        **_extract_fields(
            root,
            lambda value: integer(value, 32),
            "age number_of_floors parking_slots plot_size",
        ),
        **_extract_fields(root, flag, "has_garden has_kitchen has_parking_on_site"),
        **_extract_fields(
            root,
            text,
            """developer finishing_type floor_number furnishing_type land_number living_rooms
            moj_deed_location_description owner_name plot_number project_status uae_emirate
            unit_number""",
        ),
        "availableFrom": available_from and available_from[:10],
        "size": None if size is None else Decimal(repr(size)),
        "title": _extract_fields(title, text, "ar en"),
        "street": (
            None
            if street is None
            else {
                "width": integer(street.get("Width"), 32),
                "direction": text(street.get("Direction")),
            }
        ),
    }


def _build_price_field(row):
    def parse_condition(value):
        condition = parse_as(value, dict)
        if condition is None:
            return None
        return {
            "comment": text(condition.get("comment")),
            "enabled": flag(condition.get("enabled")),
        }

    def get_amount_string(*names):
        amount = first(*(integer(at(root, f"amounts.{name}")) for name in names))
        return None if amount is None else str(amount)

    root = payload(row.get("data"))
    return {
        "type": first(row.get("price_type"), text(at(root, "type"))),
        "amounts": {"sale": get_amount_string("sale", "sell")}
        | {n: get_amount_string(n) for n in ("monthly", "yearly")},
        "downpayment": integer(at(root, "downpayment")) or 0,
        "paymentMethods": [
            text(method) for method in parse_as(at(root, "payment_methods"), list) or []
        ],
        "minimalRentalPeriod": integer(at(root, "minimal_rental_period"), 32),
        "filter_amount": integer(at(root, "FilterAmount")),
        "sort_amount": integer(at(root, "SortAmount")),
        **_extract_fields(root, flag, "utilities_inclusive on_request"),
        **_extract_fields(root, integer, "number_of_mortgage_years number_of_cheques"),
        **_extract_fields(root, parse_condition, "obligation mortgage value_affected"),
    }


def _build_state_field(row, state_mapping):
    root = payload(row.get("data"))
    state_paths = ("type", "type.S", "M.type.S", "M.type", "S")
    state = first(
        *(text(at(root, path)) for path in state_paths), row.get("state_type")
    )
    state = state and state_mapping.get(state.lower(), state.lower())
    draft_states = """draft draft_pending_approval rejected approved unpublished validation_requested
        validation_failed allocation_requested allocation_failed""".split()
    stages = [
        stage
        for stage in ("live", "takendown", "archived")
        if str(state).startswith(stage)
    ]
    reasons = first(
        parse_as(at(root, "reasons"), list), parse_as(at(root, "M.reasons"), list), []
    )
    return {
        "type": state,
        "stage": "draft" if state in draft_states else first(*stages, state),
        "reasons": [
            _extract_fields(parse_as(reason, dict), text, "ar en") for reason in reasons
        ]
        or None,
    }


def search_document_body(data_dir):
    return _build_search_bodies(current_rows(data_dir), _load_state_mapping(data_dir))


def _build_search_bodies(latest_rows, state_mapping):
    listings = {}
    for row in latest_rows:
        listings.setdefault(row["listing_id"], {})[row["segment"]] = row
    for listing_id, segments in listings.items():
        if not (metadata := segments.get("SEGMENT#METADATA")):
            continue
        timestamps = {
            name: [row[name] for row in segments.values() if row[name] is not None]
            for name in ("created_at", "updated_at")
        }
        updated_at = max(timestamps["updated_at"], default=None)
        amenities = payload(segments.get("SEGMENT#AMENITIES", {}).get("data"))
        amenities = (
            [text(amenity) for amenity in amenities]
            if isinstance(amenities, list)
            else None
        )
        description = dict(
            segments.get("SEGMENT#DESCRIPTION", {}).get("description") or []
        )
        user_fields = {
            "assignedTo": "assigned_to",
            "createdBy": "created_by",
            "updatedBy": "updated_by",
        }
        body = {
            **_build_attribute_fields(segments.get("SEGMENT#ATTRIBUTES", {})),
            **{
                name: pruned({"id": metadata[f"{column}_id"]})
                for name, column in user_fields.items()
            },
            "audit": {"event": first(updated_at, NOW), "aggregator": NOW},
            "amenities": amenities or None,
            "client": {"id": metadata["client_id"]},
            "location": {"id": metadata["location_id"]},
            "createdAt": min(timestamps["created_at"], default=None),
            "updatedAt": updated_at,
            "description": {"ar": description.get("ar"), "en": description.get("en")},
            "firstPublishedAt": metadata["first_published_at"],
            "publishedAt": first(
                metadata["published_at"], metadata["first_published_at"]
            ),
            "id": listing_id,
            "reference": first(metadata["reference"], listing_id),
            "price": _build_price_field(segments.get("SEGMENT#PRICE", {})),
            "state": _build_state_field(
                segments.get("SEGMENT#STATE", {}), state_mapping
            ),
        }
        yield {
            "listing_id": listing_id,
            "data": transform_bottom_up(body, without_null_members),
        }


def publish_search_documents(data_dir):
    column_paths = {
        "client_id": "client.id",
        "reference": "reference",
        "last_updated": "updatedAt",
        "state_type": "state.type",
        "category": "category",
        "title_en": "title.en",
        "description_en": "description.en",
        "description_ar": "description.ar",
        "sale": "price.amounts.sale",
        "amenities": "amenities",
    }
    for row in search_document_body(data_dir):
        columns = {name: at(row["data"], path) for name, path in column_paths.items()}
        key = {
            "pk": row["listing_id"],
            "sk": "SEGMENT#catalog",
            "status": "listing.updated",
        }
        yield ENVELOPE | key | columns | {"data": row["data"]}


def _to_flat_row(typed_row):
    """Convert a row from the typed source schema to the flat source schema."""
    data = typed_row["data"] or {}
    content = data.get("array" if typed_row["sk"] == "SEGMENT#AMENITIES" else "struct")
    if street := at(content, "street"):
        content["street"] = {
            "Width": at(street, "width.int"),
            "Direction": street["direction"],
        }
    flat_fields = {"segment": typed_row["sk"], "data": json.dumps(content)}
    return defaultdict(lambda: None, typed_row | flat_fields)


def publish_legacy_documents(data_dir):
    column_paths = {
        **{name: name for name in ("reference", "category", "bedrooms", "amenities")},
        "client_id": "client.id",
        "project_status": "projectStatus",
        "plot_size": "plotSize",
        "street_width": "street.width",
        "street_direction": "street.direction",
        "title_en": "title.en",
        "price_type": "price.type",
        "sale": "price.amounts.sale",
        "downpayment": "price.downpayment",
        "state_type": "state.type",
        "description_en": "description.en",
        "last_updated": "updatedAt",
    }
    existing_keys = {
        (row["pk"], row["sk"]) for row in table(data_dir, "search_documents")
    }
    for row in _build_search_bodies(
        map(_to_flat_row, table(data_dir, "legacy_segments")),
        _load_state_mapping(data_dir),
    ):
        yield ENVELOPE | {
            **{name: at(row["data"], path) for name, path in column_paths.items()},
            "pk": row["listing_id"],
            "sk": "SEGMENT#catalog",
            "country": "sa",
            "status": "listing.updated",
            "replaced": (row["listing_id"], "SEGMENT#catalog") in existing_keys,
            "data": row["data"],
            "size": double(at(row["data"], "size")),
        }
