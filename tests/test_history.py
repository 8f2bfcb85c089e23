"""Tests for the rules that determine a listing's current rows, owner and base fields."""

from dataclasses import replace

import pytest

from relist.model import PRICE, STATE
from relist.operators.keys import listed
from relist.operators.scopes import resolve_scopes
from relist.queries import rehearsal
from relist.tables import RUN_SCOPES
from tests.support.compare import assert_same_rows, collect_rows, values
from tests.support.made_up import make_segment_row

EARLY = "2024-03-01T10:00:00Z"
LATE = "2024-03-01T11:00:00Z"


@pytest.fixture
def history_of(spark, tables):
    return lambda *rows: rehearsal.history(spark, tables(listing_segments=list(rows)))


def test_selects_current_row_by_latest_timestamp_then_highest_version(history_of):
    history = history_of(
        make_segment_row("time beats version", "STATE", 1, updated_at=LATE),
        make_segment_row("time beats version", "STATE", 2, updated_at=EARLY),
        make_segment_row("offsets count", "STATE", 1, updated_at=LATE),
        make_segment_row(
            "offsets count", "STATE", 2, updated_at="2024-03-01T14:30:00+04:00"
        ),
        make_segment_row(
            "equal instants", "STATE", 1, updated_at="2024-03-01T14:00:00+04:00"
        ),
        make_segment_row("equal instants", "STATE", 2, updated_at=EARLY),
        make_segment_row("never updated", "STATE", 1, created_at=LATE),
        make_segment_row("never updated", "STATE", 2, updated_at=EARLY),
        make_segment_row("malformed is oldest", "STATE", 1, updated_at=EARLY),
        make_segment_row(
            "malformed is oldest", "STATE", 2, updated_at="", created_at=LATE
        ),
    )
    assert dict(
        values(history.current_of(STATE, "version"), "listing_id", "version")
    ) == {
        "time beats version": 1,
        "offsets count": 1,
        "equal instants": 2,
        "never updated": 1,
        "malformed is oldest": 1,
    }


def test_counts_distinct_versions_across_int64_range(history_of):
    versions = [-(2**63), -1, 0, 63, 64, 127, 2**63 - 1]
    history = history_of(
        *(make_segment_row("A", "STATE", version) for version in versions * 2)
    )
    assert values(
        history.current_with_versions(["version"]), "version", "versions"
    ) == [(2**63 - 1, len(versions))]


def test_version_count_includes_null_keys_and_excludes_null_versions(history_of):
    history = history_of(
        make_segment_row(None, "STATE", 1, data="first", updated_at=LATE),
        make_segment_row(None, "STATE", 65, data="second"),
        make_segment_row("high", "STATE", 64, data="first"),
        make_segment_row("high", "STATE", 128, data="second"),
        make_segment_row("high", "STATE", 128, data="second"),
        make_segment_row("negative", "STATE", -1, data="first"),
        make_segment_row("negative", "STATE", None, data="second"),
        make_segment_row("no segment", "STATE", 70, data="first") | {"segment": None},
        make_segment_row("no version", "STATE", None, data="first"),
    )
    assert values(
        history.current_with_versions(["data"]), "listing_id", "data", "versions"
    ) == [
        ("high", "second", 2),
        ("negative", "first", 1),
        ("no segment", "first", 1),
        ("no version", "first", None),
        (None, "first", 2),
    ]


def test_nulls_are_not_filled_from_older_versions(history_of):
    history = history_of(
        make_segment_row("A", "STATE", 1, data="old"), make_segment_row("A", "STATE", 2)
    )
    assembled_df = history.assembled({STATE: ["data"], PRICE: ["data"]})
    assert collect_rows(assembled_df) == [
        {"listing_id": "A", "state": {"data": None}, "price": None}
    ]


def test_timestamps_come_from_current_rows_across_all_segments(history_of):
    history = history_of(
        make_segment_row("A", "METADATA", client_id="owner", updated_at=EARLY),
        make_segment_row("A", "MEDIA", client_id="uploader", created_at=LATE),
        make_segment_row(
            "A", "unheard of", 1, updated_at="sorts last, but is superseded"
        ),
        make_segment_row("A", "unheard of", 2, created_at=EARLY, updated_at=LATE),
    )
    timestamp_cols = ("created_at", "updated_at")
    assert values(history.base_fields(), *timestamp_cols, "client_id") == [
        (EARLY, LATE, "uploader")
    ]
    assert values(history.assembled_with_times({}), *timestamp_cols) == [(EARLY, LATE)]
    assert values(history.owners(), "client_id") == ["owner"]


def test_mostly_current_hint_does_not_change_results(spark, history_of):
    history = history_of(
        *[
            make_segment_row(
                "A", "STATE", 2, data="new", updated_at=EARLY, created_at=LATE
            )
        ]
        * 2,
        make_segment_row(
            "A", "STATE", 1, data="old", updated_at="superseded", created_at=""
        ),
        make_segment_row("A", "unheard of", 1, updated_at="superseded", created_at=""),
        make_segment_row("A", "unheard of", 2, updated_at=LATE),
        make_segment_row("A", "", 1, updated_at="superseded", created_at="")
        | {"segment": None},
        make_segment_row("A", "", 2, created_at=EARLY) | {"segment": None},
        make_segment_row("no part", "MEDIA", created_at=EARLY),
        make_segment_row("no times", "PRICE", None),
        make_segment_row(None, "PRICE", data="of nobody", updated_at=LATE),
    )
    segment_cols = {STATE: ["data", "updated_at"], PRICE: ["data"]}
    ids_df = listed(spark, "listing_id", ["A", "no part"])
    for variant in (history, history.only(ids_df), history.only(ids_df, is_short=True)):
        hinted_df = replace(variant, mostly_current=True).assembled_with_times(
            segment_cols
        )
        assert_same_rows(
            collect_rows(hinted_df),
            collect_rows(variant.assembled_with_times(segment_cols)),
        )
        assert ("A", EARLY, LATE) in values(
            hinted_df, "listing_id", "created_at", "updated_at"
        )


def test_scope_resolves_by_listing_ids_then_client_ids_then_defaults_to_all(
    spark, tables
):
    scope_rows = [
        ("both", "listing", " unknown "),
        ("both", "client", "8"),
        ("owner", "client", "8"),
        ("owner", "listing", " "),
        ("former owner", "client", "7"),
        ("blank", "client", None),
    ]
    data_dir = tables(
        run_scopes=[dict(zip(RUN_SCOPES.columns, row)) for row in scope_rows],
        listing_segments=[
            make_segment_row("A", "METADATA", 1, client_id="7"),
            make_segment_row("A", "METADATA", 2, client_id="8"),
            make_segment_row("B", "MEDIA", client_id="8"),
        ],
    )
    scopes_df = rehearsal.read(spark, data_dir, RUN_SCOPES)
    resolved_df = resolve_scopes(scopes_df, rehearsal.history(spark, data_dir))
    assert values(resolved_df, "scope_name", "basis", "listing_id") == [
        ("blank", "all", "A"),
        ("blank", "all", "B"),
        ("both", "listings", "unknown"),
        ("owner", "clients", "A"),
    ]
