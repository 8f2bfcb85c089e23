"""Check queries against hand-written results on a SparkSession the library did not configure.

The malformed JSON here is synthetic test data.
"""

import json
from decimal import Decimal

import pytest

from relist.plans import transfer
from relist.queries import layouts, listings, payloads, rehearsal
from tests.support import made_up
from tests.support.compare import values
from tests.support.made_up import make_catalog_row, make_segment_row

EXTREME_NUMBERS_JSON = (
    f'{{"a":1.2345678901234567891e3,"b":[{"1234567890" * 4}],"c":{{"d":1e400}}}}'
)
DEEPLY_NESTED_JSON = '{"a":' * 3000 + "1" + "}" * 3000

STATE_PAYLOADS = {
    "junk": '{"type":"live"},"stage":"x"',
    "garbage": '{"type":"live"}}]} garbage',
    "twice": '{"struct":{"type":"live","x":1,"x":2}}',
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    key = '"listing_id":{"S":"A"},"segment":{"S":"SEGMENT#STATE"}'
    bodies = [
        f'{{"Item":{{{key}}}}},"x":1',
        f'{{"Item":{{{key},"data":{{"N":"1"}},"data":{{"N":"2"}}}}}}',
        '{"Item":{"a":' + '{"L":[' * 3000 + '{"N":"1"}' + "]}" * 3000 + "}}",
    ]
    prices = {
        "plain": EXTREME_NUMBERS_JSON,
        "wrapped": f'{{"struct":{EXTREME_NUMBERS_JSON}}}',
    }
    return made_up.write_tables(
        tmp_path_factory.mktemp("plain"),
        listing_segments=[
            *(
                make_segment_row(listing_id, "STATE", data=text, state_type="draft")
                for listing_id, text in STATE_PAYLOADS.items()
            ),
            *(
                make_segment_row(listing_id, "PRICE", data=text)
                for listing_id, text in prices.items()
            ),
            make_segment_row("deep", "ATTRIBUTES", data=DEEPLY_NESTED_JSON),
            make_segment_row(
                "deep", "AMENITIES", data=f'["pool",{DEEPLY_NESTED_JSON}]'
            ),
        ],
        catalog_segments=[make_catalog_row("AE#deep", "AMENITIES", data='["gym"]')],
        export_lines=[
            {"line_id": line_id, "body": body} for line_id, body in enumerate(bodies)
        ],
    )


@pytest.fixture
def result(spark, data_dir):
    """Return a helper that runs a query in a new session without the library's default config."""

    def run_query(query):
        session = spark.newSession()
        assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
        return query(session, data_dir)

    return run_query


def test_both_parsers_reject_malformed_json_and_keep_last_duplicate_key(result):
    unwrapped_df = result(payloads.unwrap_payloads).filter("segment = 'SEGMENT#STATE'")
    assert values(unwrapped_df, "listing_id", "shape", "payload") == [
        ("garbage", "broken", None),
        ("junk", "broken", None),
        ("twice", "struct", '{"type":"live","x":2}'),
    ]
    states = dict(values(result(listings.extract_state), "listing_id", "state_type"))
    assert states == {"garbage": "draft", "junk": "draft", "twice": "live"}
    lines = values(result(layouts.ingest_export_lines), "line_id", "status", "data")
    assert lines == [(0, "bad_json", None), (1, "ok", "2"), (2, "no_key", None)]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (payloads.unwrap_payloads, "payload"),
        (payloads.prune_payload_top_level, "data"),
        (payloads.prune_payload_deep, "data"),
    ],
)
def test_preserves_numeric_precision_and_deep_nesting(result, query, column):
    texts = dict(values(result(query), "listing_id", column))
    decode = json.JSONDecoder(parse_float=Decimal).decode
    assert (
        decode(texts["plain"])
        == decode(texts["wrapped"])
        == decode(EXTREME_NUMBERS_JSON)
    )
    assert texts["deep"] == DEEPLY_NESTED_JSON


def test_json_traversals_reach_deeply_nested_leaves(result):
    assert values(result(payloads.coerce_for_write), "path") == ["/a" * 3000]
    assert "/a" + "/0" * 3000 in values(result(layouts.decode_typed_items), "path")
    paths_df = result(payloads.payload_union_schema).filter(
        "segment = 'SEGMENT#ATTRIBUTES'"
    )
    assert paths_df.count() == 3000


def test_migrate_preserves_siblings_of_deeply_nested_values(result):
    run = result(rehearsal.new_run)
    transfer.migrate(run, steps=["AMENITIES", "ATTRIBUTES"])
    written_df = run.catalog.read().filter("catalog_id = 'AE#deep'")
    assert values(written_df, "data") == ['["pool",null]', DEEPLY_NESTED_JSON]
