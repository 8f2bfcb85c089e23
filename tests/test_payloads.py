"""Tests for payload parsing and cleaning. The malformed JSON here is synthetic test data."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from relist.functions import cleaning, times
from relist.functions.payloads import (
    BIGINT,
    DOUBLE,
    BOOLEAN,
    INT,
    LENGTH,
    TEXT,
    read_payload,
)
from relist.functions.states import CATALOG_STATES, MAX_STATES, StateMap, stage
from relist.functions.values import percentage
from tests.support import brute_force
from tests.support.compare import collect_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate_column(column, texts):
        df = spark.createDataFrame([(text,) for text in texts], "data string").coalesce(
            1
        )
        return {
            row["data"]: row["got"]
            for row in collect_rows(df.withColumn("got", column))
        }

    return evaluate_column


@pytest.mark.parametrize(
    ("reader", "readings"),
    [
        (TEXT, {'" a "': " a ", '"{}"': "{}", "12": "12", "12.0": "12", "1e3": "1000"}),
        (TEXT, dict.fromkeys(["12.5", "true", "{}", '["a"]', "null"])),
        (
            BOOLEAN,
            {"false": False, '"TRUE"': True, '"yes"': None, "1": None, '" true"': None},
        ),
        (
            DOUBLE,
            {
                "1.5": 1.5,
                '"-12.5"': -12.5,
                '{"long":3,"double":2.5}': 2.5,
                '{"long":3}': 3.0,
            },
        ),
        (
            DOUBLE,
            dict.fromkeys(
                ['"1e3"', '"1,200"', '""', '"NaN"', "true", '{"long":"3"}', "[1]"]
            ),
        ),
        (BIGINT, {"-2.9": -2, '"9007199254740993.9"': 2**53 + 1, str(2**63): None}),
        (INT, {'"007"': 7, str(2**31 - 1): 2**31 - 1, str(2**31): None, '"5+"': None}),
        (LENGTH, {"[1,null]": 2, '" [[]]"': 1, "[]": 0, "{}": None, '"[1"': None}),
    ],
)
def test_readers_coerce_values_or_return_null(evaluate, reader, readings):
    expected = {f'{{"v":{raw}}}': parsed for raw, parsed in readings.items()}
    assert evaluate(read_payload("data", {"v": reader})["v"], expected) == expected


def test_unwraps_payloads_and_returns_null_for_malformed_json(evaluate):
    expected = {
        '{"a":"x"}': "x",
        '{"struct":{"a":"x"},"array":null}': "x",
        '{"struct":"{\\"a\\":\\"x\\"}"}': "x",
        '{"struct":null,"array":{"a":"x"}}': "x",
        '{"struct":null,"a":"x"}': None,
        '{"A":"x"}': None,
        '{"a":"x"': None,
        '{"a":"x"}}': None,
        '{"a":"x"} and more': None,
        '{"a":"x"},"stage":"x"': None,
        '{"a":"x"},{"a":"y"}': None,
        '{"a":"x"}}]} garbage': None,
        '{"a":"x"}]} garbage': None,
        '{}],"v":[{},{"a":"x"}': None,
        f'{{"a":"x","b":{"9" * 5000}}}': "x",
        "": None,
        None: None,
    }
    assert evaluate(read_payload("data", {"a": TEXT})["a"], expected) == expected


def test_reads_fields_with_deeply_nested_siblings(evaluate):
    def make_json(leaf, depth):
        return '{"z":' + '[{"]\\"":' * depth + leaf + "}]" * depth + ',"a":"x"}'

    deep = make_json("1", 50_000)
    wrapped = [f'{{"struct":{deep}}}', json.dumps({"struct": deep})]
    wide = json.dumps({"z": ["[" * 3000, *[[]] * 3000], "a": "x"})
    expected = dict.fromkeys(
        [deep, *wrapped, wide, make_json("1", 99), make_json("1", 100)], "x"
    )
    expected |= dict.fromkeys(
        [make_json("oops", 50_000), deep + "}", '{"a":' + "[" * 100_000]
    )
    assert evaluate(read_payload("data", {"a": TEXT})["a"], expected) == expected


def test_rejects_trailing_content_after_array(evaluate):
    expected = {
        '["x"] ': ["x"],
        **dict.fromkeys(['["x"],1', '["x"]] junk', '["x"],0] junk']),
    }
    assert evaluate(read_payload("data", [TEXT]), expected) == expected


def test_detects_json_corruption_at_any_position(evaluate):
    inner = '{"a":"x","b":[1.5,{"c":"\\u00e9\\n"},true],"d":"y"}'
    texts = {
        payload[:start] + replacement + payload[end:]
        for payload in (inner, f'{{"struct":{inner}}}', json.dumps({"struct": inner}))
        for start in range(len(payload) + 1)
        for end in (start, start + 1, len(payload))
        for replacement in ("", *"{}[]\"',:0\\\t")
    }
    expected = {text: brute_force.at(brute_force.payload(text), "a") for text in texts}
    assert evaluate(read_payload("data", {"a": TEXT})["a"], texts) == expected


def test_invalid_field_does_not_affect_siblings(evaluate):
    text = json.dumps(
        {"a": 5, "b": '{"c":[1,"x",null]}', "d": [{"e": 1}, 2, '{"e":"3"}']}
    )
    column = read_payload("data", {"a.z": TEXT, "b.c": [INT], "d": [{"e": INT}]})
    assert evaluate(column, [text])[text] == {
        "a_z": None,
        "b_c": [1, None, None],
        "d": [{"e": 1}, None, {"e": 3}],
    }


def test_attributes_are_pruned_unwrapped_renamed_and_coerced(evaluate):
    expected = {
        '{"a":null,"b":{"c":[{}]},"d":0,"e":false,"f":""}': '{"d":0,"e":false,"f":""}',
        '{"size":{"long":null,"double":2.5},"x":[{"int":4}]}': '{"size":2.5,"x":[4]}',
        '{"street":{"Width":"8.9","Direction":"N"}}': '{"street":{"width":8,"direction":"n"}}',
        '{"street":"{Direction=N E, Width=}"}': '{"street":{"Direction":"N E","Width":0}}',
        '{"age":["3"],"bedrooms":"2"}': '{"age":[3],"bedrooms":"2"}',
        '{"has_garden":"TRUE","has_kitchen":"no"}': '{"has_garden":true,"has_kitchen":"no"}',
        '{"title":{"en":"{a=1}"},"note":"{a=1, b}"}': '{"title":{"en":"{a=1}"},"note":{"a":"1"}}',
        '{"n":"{a=0, a={age=2, c=x=y}, d=}"}': '{"n":{"a":{"age":2,"c":"x=y"},"d":""}}',
        '{"size":"0.12345678901234567890123"}': '{"size":0.12345678901234567890123}',
        '{"a":[null]}': None,
        '{"a":NaN}': None,
    }
    assert evaluate(cleaning.normalize_attributes("data"), expected) == expected


def test_prune_payload_is_idempotent(evaluate, odd_dir):
    texts = {row["data"] for row in brute_force.current_rows(odd_dir)}
    column = cleaning.prune_payload("data")["data"]
    pruned = set(evaluate(column, texts).values())
    assert evaluate(column, pruned) == {text: text for text in pruned}


def test_pathological_json_causes_no_task_failure_or_data_loss(evaluate):
    deep_payloads = ['[{"a":' * depth + "1" + "}]" * depth for depth in (450, 50_000)]
    expected = {
        **{
            text: text
            for text in (*deep_payloads, f"[{'9' * 5000}]", f"[1e{'9' * 30}]")
        },
        "[" * 100_000: None,
        '["\\ud800", "\\\\ud800", "\\ud83d\\ude00"]': '["?","\\\\ud800","😀"]',
        "[1e999999999]": "[1E+999999999]",
        '{"street":{"Width":1e999999999,"Direction":1e999999999}}': '{"street":{}}',
    }
    assert evaluate(cleaning.normalize_attributes("data"), expected) == expected
    assert len(evaluate(read_payload("data", [BIGINT]), expected)) == len(expected)


def test_parse_iso_timestamp_requires_valid_datetime_with_timezone(evaluate):
    expected = {
        "2024-03-01T14:00:00.5+04:00": datetime(2024, 3, 1, 10, 0, 0, 500_000, UTC),
        **dict.fromkeys(
            ["2024-03-01", "2024-03-01T10:00:00", "2024-02-30T00:00:00Z", ""]
        ),
    }
    assert evaluate(times.parse_iso_timestamp("data"), expected) == expected


def test_timestamps_are_formatted_in_utc_and_truncated_to_seconds(evaluate):
    ts = times.parse_iso_timestamp("data")
    column = F.struct(
        times.format_utc_timestamp(ts).alias("text"),
        times.to_epoch_nanos(ts).alias("nanos"),
    )
    expected = {
        "1969-12-31T23:59:59.9Z": {"text": "1969-12-31T23:59:59Z", "nanos": -(10**9)},
        "2300-01-01T04:00:00+04:00": {"text": "2300-01-01T00:00:00Z", "nanos": None},
        "unknown": {"text": None, "nanos": None},
    }
    assert evaluate(column, expected) == expected


def test_state_is_lowercased_and_mapped_once(evaluate):
    expected = {"A": "b", "b": "c", " A": " a", None: None}
    assert evaluate(StateMap({"a": "b", "b": "c"}).mapped("data"), expected) == expected


def test_derives_stage_from_state(evaluate):
    expected = {
        "rejected": "draft",
        "live_x": "live",
        "draft_x": "draft_x",
        "": "",
        None: None,
    }
    assert evaluate(stage(F.col("data")), expected) == expected


def test_default_state_map_matches_sample_table(sample_dir):
    expected_pairs = [
        tuple(row.values()) for row in brute_force.table(sample_dir, "state_map")
    ]
    assert CATALOG_STATES == dict(expected_pairs)


def test_state_map_rejects_oversized_table(spark):
    df = spark.range(MAX_STATES + 1).selectExpr(
        "id AS source_state", "id AS catalog_state"
    )
    with pytest.raises(ValueError, match="not a renaming"):
        StateMap.from_table(df)


def test_percentage_is_exact_and_rounds_half_up(spark):
    cases = [
        (1, 800, "0.13"),
        (12_499_999_999, 10**13, "0.12"),
        (5, 5, "100.00"),
        (0, 0, "0.00"),
    ]
    df = spark.createDataFrame(cases, "part bigint, whole bigint, wanted string")
    for actual, expected in df.select(percentage("part", "whole"), "wanted").collect():
        assert str(actual) == expected
