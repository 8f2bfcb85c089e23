"""Builders for small test tables. All data is synthetic, including the malformed JSON."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from relist import tables

_TEXT, _LONG = pa.string(), pa.int64()
_BILINGUAL = pa.struct({"ar": _TEXT, "en": _TEXT})
_CONDITION = pa.struct({"comment": _TEXT, "enabled": pa.bool_()})
_TYPED_PAYLOAD = pa.struct(
    {
        "age": _LONG,
        **dict.fromkeys(("bathrooms", "bedrooms", "category", "developer"), _TEXT),
        "has_garden": pa.bool_(),
        **dict.fromkeys(("owner_name", "plot_number"), _TEXT),
        "plot_size": pa.struct({"long": _LONG}),
        "project_status": _TEXT,
        "size": pa.struct({"long": _LONG, "double": pa.float64()}),
        "street": pa.struct(
            {"direction": _TEXT, "width": pa.struct({"int": pa.int32()})}
        ),
        "title": _BILINGUAL,
        "type": _TEXT,
        "amount": _LONG,
        "amounts": pa.struct(
            dict.fromkeys(("sale", "sell", "monthly", "yearly"), _LONG)
        ),
        "downpayment": _LONG,
        **dict.fromkeys(("mortgage", "obligation"), _CONDITION),
        "payment_methods": pa.list_(_TEXT),
        "reasons": pa.list_(_BILINGUAL),
    }
)
_TYPED_SOURCE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("listing_id", "sk", "client_id", "created_at", "updated_at"), _TEXT
        ),
        **dict.fromkeys(
            ("state_type", "price_type", "category", "bedrooms", "reference"), _TEXT
        ),
        "description": _BILINGUAL,
        "data": pa.struct({"array": pa.list_(_TEXT), "struct": _TYPED_PAYLOAD}),
        "hashes": pa.struct({"m": pa.map_(_TEXT, pa.binary())}),
        "quality_score": pa.float64(),
    }
)

_SPECS = (
    *(
        tables.LISTINGS,
        tables.REFERENCES,
        tables.EXPORT_LINES,
        tables.CHANGES,
        tables.RUN_SCOPES,
    ),
    *(
        tables.PROGRESS_LOG,
        tables.STATE_MAP,
        tables.CATALOG,
        tables.LOOKUP,
        tables.SEARCH,
    ),
)
SCHEMAS = {spec.name: to_arrow_schema(spec.schema) for spec in _SPECS}
SCHEMAS["legacy_segments"] = _TYPED_SOURCE_SCHEMA

LOG_TABLE = tables.PROGRESS_LOG.name

FEED_START = datetime(2025, 6, 1, tzinfo=UTC)


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir, **rows):
    for name in SCHEMAS:
        write_table(f"{data_dir}/{name}.parquet", name, rows.pop(name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def make_segment_row(listing_id, segment_name, version=1, **columns):
    """Build a source row, serializing `data` to JSON if it is a dict or list."""
    if isinstance(columns.get("data"), (dict, list)):
        columns["data"] = json.dumps(columns["data"])
    return {
        "listing_id": listing_id,
        "segment": f"SEGMENT#{segment_name}",
        "version": version,
        **columns,
    }


def make_catalog_row(catalog_id, segment_name, **columns):
    return {"catalog_id": catalog_id, "segment": f"SEGMENT#{segment_name}", **columns}


def make_document_row(pk, kind="catalog", country="ae", **columns):
    return {"pk": pk, "sk": f"SEGMENT#{kind}", "country": country, **columns}


def make_change_row(
    change_id, listing_id, segment_name, op="MODIFY", minute=0, delay=0, data=None
):
    changed_at = FEED_START + timedelta(minutes=minute)
    return {
        "change_id": change_id,
        "listing_id": listing_id,
        "segment": f"SEGMENT#{segment_name}",
        "op": op,
        "changed_at": changed_at,
        "logged_at": changed_at + timedelta(minutes=delay),
        "data": data,
    }


_SEGMENTS = "AMENITIES ATTRIBUTES DESCRIPTION PRICE METADATA STATE MEDIA COMPLIANCE price".split()
_CLIENTS = ["7", "8", "9", " 7", "", None, "client'; --"]
_STATES = [
    "live",
    "LIVE",
    " live",
    "Approved",
    "pending_approval",
    "takendown_x",
    "",
    "unheard",
]
_TOPICS = ["media", "Media", "media_order", "compliance", "quality_score", "price", ""]
_TIMESTAMPS = [
    *(
        "2024-03-01T10:00:00Z",
        "2024-03-01T14:00:00+04:00",
        "2024-03-01T10:00:00.000001Z",
    ),
    *(
        "2024-03-01T09:00:00-03:30",
        "2023-01-01T00:00:00Z",
        "2024-02-30T00:00:00Z",
        "2025-01-01",
    ),
    *(
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00Z\n",
        "2025-01-01T00:00:00.1234567Z",
        "",
        None,
    ),
]
_WORDS = [
    *(
        "villa",
        "",
        " North ",
        "شقة",
        "😀",
        'a "b" \\ c\n',
        "TRUE",
        "false",
        "null",
        "[]",
        "[1",
    ),
    *(
        "12",
        "-12.50",
        "007",
        "1e3",
        "+5",
        "12 ",
        "٣",
        "2147483648",
        "9223372036854775808",
    ),
    *(
        "{Direction=North East, Width=12}",
        "{Width=}",
        "{size=3,a=b=c}",
        "{x}",
        '{"size":"7"}',
    ),
    "2024-11-14T08:00:00Z",
]
_NUMBERS = [0, 3, -7, 12.5, -0.5, 80.0, 2**31, 2**53 + 1, 2**63 - 1, 2**63, 1e16]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "{",
    '{"type":"li',
    '{"a":1}}',
    '{"a":1}{"b":2}',
    "[1]]",
    "1,2",
]
_ATTRIBUTE_FIELDS = """age available_from bathrooms bedrooms category developer finishing_type
    furnishing_type has_garden has_kitchen has_parking_on_site land_number living_rooms size type
    moj_deed_location_description number_of_floors owner_name parking_slots plot_number plot_size
    floor_number project_status uae_emirate unit_number ai_content_used Size a/b~c""".split()
_PRICE_FIELDS = """type FilterAmount SortAmount downpayment number_of_mortgage_years number_of_cheques
    minimal_rental_period utilities_inclusive on_request""".split()


class EdgeCaseGenerator(random.Random):
    """Generate random values in every known valid and malformed format found in the tables."""

    def anything(self, depth=2):
        kind = self.randrange(9 if depth else 6)
        if kind < 6:
            scalars = [_WORDS, _WORDS, _WORDS, _NUMBERS, _NUMBERS, [True, False, None]]
            return self.choice(scalars[kind])
        if kind == 6:
            return [self.anything(depth - 1) for _ in range(self.randrange(3))]
        keys = (
            ["long", "double"]
            if kind == 7
            else ["int", "en", "age", "has_garden", "", "*"]
        )
        return {
            key: self.anything(depth - 1)
            for key in self.sample(keys, self.randrange(3))
        }

    def disguised(self, value):
        """Return `value`, occasionally JSON-encoded or replaced with a random value."""
        return self.choice([value] * 6 + [json.dumps(value), self.anything()])

    def some(self, **members):
        return self.disguised({k: v for k, v in members.items() if self.random() < 0.7})

    def several(self, make_element):
        return self.disguised([make_element() for _ in range(self.randrange(4))])

    def loose(self, *field_names):
        return {name: self.anything() for name in field_names}

    def state_members(self):
        def random_state():
            return self.choice(
                [self.choice(_STATES), self.some(S=self.choice(_STATES)), None]
            )

        reasons = self.several(lambda: self.some(**self.loose("ar", "en")))
        return {"type": random_state(), "stage": random_state(), "reasons": reasons}

    def content(self, segment_name):
        if segment_name == "AMENITIES":
            return self.several(self.anything)
        if segment_name == "STATE":
            fields = self.state_members()
            return self.some(
                **fields, M=self.some(**self.state_members()), S=self.anything()
            )
        if segment_name == "ATTRIBUTES":
            street = self.loose("Width", "Direction")
            title = self.loose("ar", "en")
            nested = {"street": self.some(**street), "title": self.some(**title)}
            return self.some(**self.loose(*_ATTRIBUTE_FIELDS), **nested)
        if segment_name == "PRICE":
            conditions = ("obligation", "mortgage", "value_affected")
            return self.some(
                **self.loose(*_PRICE_FIELDS),
                **{
                    key: self.some(**self.loose("comment", "enabled"))
                    for key in conditions
                },
                amounts=self.some(**self.loose("sale", "sell", "monthly", "yearly")),
                payment_methods=self.several(self.anything),
            )
        if segment_name == "MEDIA":
            return self.some(images=self.several(self.image))
        return self.anything(depth=4)

    def image(self):
        return self.some(
            original=self.some(**self.loose("url", "height", "width")),
            watermarked=self.some(**self.loose("url")),
            source=self.some(**self.loose("url")),
        )

    def stored(self, payload):
        """Serialize a payload for the `data` column as plain, wrapped or malformed JSON."""
        if self.random() < 0.08:
            return self.choice(_MALFORMED_PAYLOADS)
        wrappers = [
            {"array": None, "struct": payload},
            {"struct": json.dumps(payload), "array": [1]},
            {"struct": None, "array": payload, "type": "ignored"},
        ]
        return json.dumps(
            self.choice([payload] * 3 + wrappers), ensure_ascii=self.random() < 0.3
        )

    def of_type(self, data_type):
        if self.random() < 0.25:
            return None
        if pa.types.is_struct(data_type):
            return {field.name: self.of_type(field.type) for field in data_type}
        if pa.types.is_map(data_type):
            keys = self.sample([*_TOPICS, "en", "ar"], self.randrange(5))
            return [(key, self.of_type(data_type.item_type)) for key in keys]
        if pa.types.is_list(data_type):
            return [
                self.of_type(data_type.value_type) for _ in range(self.randrange(3))
            ]
        scalars = {
            _TEXT: _WORDS + _STATES,
            pa.bool_(): [True, False],
            pa.float64(): [0.0, -2.75, 1e300],
            pa.binary(): [b"", bytes(range(100))],
        }
        return self.choice(scalars.get(data_type, [0, 5, -3]))

    def row(self, table_name, **overrides):
        record = {field.name: self.of_type(field.type) for field in SCHEMAS[table_name]}
        pools = {
            "client_id": _CLIENTS,
            "created_at": _TIMESTAMPS,
            "updated_at": _TIMESTAMPS,
        }
        return (
            record
            | {k: self.choice(v) for k, v in pools.items() if k in record}
            | overrides
        )

    def typed(self, value):
        """Encode a value as DynamoDB-style typed JSON, occasionally returning a malformed one."""
        if self.random() < 0.05:
            invalid = [
                {"S": 1},
                {"N": "x"},
                {"N": 1},
                {"S": "a", "N": "1"},
                {"SS": ["a", 1]},
                "a",
            ]
            return self.choice(
                [*invalid, {}, {"B": "AAE="}, {"SS": ["b", "a"]}, {"N": "-00.0"}]
            )
        if isinstance(value, dict):
            return {"M": {key: self.typed(item) for key, item in value.items()}}
        if isinstance(value, list):
            return {"L": [self.typed(element) for element in value]}
        if value is None or isinstance(value, (bool, str)):
            tag = "S" if isinstance(value, str) else "BOOL"
            return {"NULL": True} if value is None else {tag: value}
        return {
            "N": self.choice(
                [f"{int(value)}", f"{value:.2f}", "0.1234567890123456789012"]
            )
        }

    def export_line(self, listing_id):
        segment_name = self.choice(_SEGMENTS)
        item = {
            "listing_id": listing_id,
            self.choice(["segment"] * 4 + ["SK"]): self.choice(
                [f"SEGMENT#{segment_name}"] * 9 + [""]
            ),
            "version": self.randrange(3),
            "data": self.content(segment_name),
            "client_id": self.choice(_CLIENTS),
            "state_type": self.choice(_STATES),
            **{
                column: self.choice(_TIMESTAMPS)
                for column in ("created_at", "updated_at")
            },
            **self.loose(
                "web_ids", "hashes", "description", "quality_score", "surprise"
            ),
        }
        line = json.dumps(
            {"Item": {name: self.typed(value) for name, value in item.items()}}
        )
        invalid_lines = [
            *_MALFORMED_PAYLOADS,
            '{"itemCount":3}',
            '{"Item":[]}',
            '{"Item":"{}"}',
            line[:-9],
        ]
        return line if self.random() < 0.85 else self.choice(invalid_lines)

    def search_body(self, kind):
        if kind == "media":
            client = self.choice([*_CLIENTS, 8])
            return self.some(client_id=client, images=self.several(self.anything))
        return self.some(
            client=self.some(id=self.choice(_CLIENTS)),
            updatedAt=self.choice([None, self.choice(_TIMESTAMPS)]),
            state=self.some(type=self.choice(_STATES)),
            price=self.some(amounts=self.some(sale=self.anything())),
            category=self.choice([None, self.anything()]),
        )


def generate_edge_case_rows(seed, num_listings=80):
    """Generate random rows for every table, constrained only by the tables' data contracts."""
    rng = EdgeCaseGenerator(seed)
    source_ids = [f"L{index}" for index in range(num_listings)]
    source_ids += ["", "l1", "AE#L1", "L 1", "عقار", "😀", "￮"]
    all_ids = [*source_ids, "gone", "lost"]

    def sample(values, fraction=0.75):
        return [value for value in values if rng.random() < fraction]

    def add_duplicates(rows):
        return rng.sample(rows := rows + sample(rows, 0.1), len(rows))

    def make_payload(segment_name):
        return rng.stored(rng.content(segment_name))

    reference_keys = [
        (f"REFERENCE#r #{n}", f"CLIENT#{client}") for n in range(40) for client in "78"
    ]
    reference_keys += [
        (f"REFERENCE#{listing_id}",) * 2 for listing_id in source_ids
    ] + [("reference#x", "CLIENT#7")]
    catalog_ids = [f"AE#{listing_id}" for listing_id in all_ids] + [
        "SA#L1",
        "SA#L2",
        "ae#L1",
        "AEX#L1",
        "AE",
    ]
    lookup_keys = [(f"{c}#{pk}", sk) for pk, sk in reference_keys for c in ("AE", "SA")]
    ids_by_scope = {
        ("pilot", "listing"): sample(all_ids, 0.5),
        ("pilot", "client"): ["7"],
        ("withdrawn", "listing"): sample(all_ids, 0.3),
        ("mixed", "listing"): sample(all_ids, 0.5),
        ("mixed", "client"): ["7", "8"],
        ("agencies", "client"): ["7", "8", "unknown"],
        ("offboarded", "client"): ["9", "client'; --", "unknown"],
        ("strangers", "client"): ["unknown"],
        ("blank", "listing"): [],
        ("void", "client"): [],
    }
    source_rows = [
        rng.row(
            "listing_segments",
            **make_segment_row(listing_id, name, version),
            data=make_payload(name),
        )
        for listing_id in source_ids
        for name in sample(_SEGMENTS)
        for version in (
            range(-66, 130, 3) if listing_id == "L0" else range(rng.randint(1, 3))
        )
    ]
    change_rows = [
        make_change_row(
            change_id,
            rng.choice(["L0", rng.choice(all_ids)]),
            name,
            op,
            minute,
            delay,
            make_payload(name),
        )
        for change_id in range(8 * num_listings)
        for name, op in [
            (rng.choice(_SEGMENTS), rng.choice(["INSERT", "MODIFY", "REMOVE"]))
        ]
        for minute, delay in [
            (rng.choice([0, 0.01, 59.999, 60, 900]), rng.choice([0, 10, 10.001]))
        ]
    ]
    log_rows = [
        rng.row(
            LOG_TABLE, step=step, listing_id=listing_id, outcome=outcome, logged_at=None
        )
        for listing_id in sample(all_ids)
        for step in ("REFERENCES", *_SEGMENTS[:7])
        for outcome in sample(["written", "empty", "throttled", None])
    ]
    start_ns = int(FEED_START.timestamp()) * 10**9
    return {
        "listing_segments": add_duplicates(source_rows),
        "legacy_segments": add_duplicates(
            [
                rng.row("legacy_segments", listing_id=listing_id, sk=f"SEGMENT#{name}")
                | ({"data": None} if name == "COMPLIANCE" else {})
                for listing_id in source_ids[-30:]
                for name in sample(_SEGMENTS)
            ]
        ),
        "export_lines": [
            {
                "line_id": n,
                "file_name": "part-0",
                "body": rng.export_line(rng.choice(source_ids[-20:])),
            }
            for n in range(5 * num_listings)
        ],
        "client_references": add_duplicates(
            [
                rng.row(
                    "client_references",
                    pk=pk,
                    sk=sk,
                    listing_id=rng.choice([*all_ids, None]),
                )
                for pk, sk in sample(reference_keys)
            ]
        ),
        "catalog_segments": [
            rng.row(
                "catalog_segments",
                **make_catalog_row(catalog_id, name),
                data=make_payload(name),
            )
            for catalog_id in sample(catalog_ids)
            for name in sample(_SEGMENTS)
        ],
        "catalog_references": [
            rng.row(
                "catalog_references",
                pk=pk,
                sk=sk,
                catalog_id=rng.choice([*catalog_ids, None]),
            )
            for pk, sk in sample(lookup_keys)
        ],
        "search_documents": [
            rng.row(
                "search_documents",
                **make_document_row(listing_id, kind, country),
                version=version,
            )
            | {"data": rng.stored(rng.search_body(kind))}
            for listing_id in all_ids
            for kind in sample(["catalog", "media", "boost"])
            for country in [rng.choice(["ae"] * 6 + ["sa", "sa", "AE", " sa", None])]
            for version in [rng.choice([None, 0, start_ns, start_ns - 1, 2**63 - 1])]
        ],
        "segment_changes": add_duplicates(change_rows),
        "run_scopes": [
            {"scope_name": name, "id_kind": kind, "id_text": id_text}
            for (name, kind), ids in ids_by_scope.items()
            for id_text in [
                *ids,
                *(f" {value}  " for value in sample(ids)),
                None,
                "",
                "  ",
            ]
        ],
        LOG_TABLE: add_duplicates(
            [row | {"entry_id": n} for n, row in enumerate(log_rows)]
        ),
        "state_map": [
            {"source_state": source_state, "catalog_state": catalog_state}
            for source_state, catalog_state in [
                ("live", "live"),
                ("approved", "draft"),
                ("pending_approval", "approved"),
            ]
        ],
    }
