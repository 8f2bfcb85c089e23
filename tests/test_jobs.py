"""Tests for batch job writes, counts and rejected inputs that query results do not cover."""

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from relist.model import CATALOG_SEGMENTS, PRICE
from relist.operators import documents, keys, reshape
from relist.operators.keys import InvalidKeyError, KeyLayout
from relist.operators.scopes import Scope
from relist.plans import deletion, transfer, validation
from relist.plans.run import Outcome
from relist.queries import listings, rehearsal
from relist.queries.deletion import delete_only_listings, offboard_clients
from relist.queries.transfer import migrate_client_scope
from relist.queries.validation import validate_search_scope
from relist.sources.keyed_table import KeyedTable
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_same_rows,
    read_report_rows,
    collect_rows,
    values,
)
from tests.support.made_up import make_catalog_row, make_document_row, make_segment_row

MARCH_TIMESTAMP = "2024-03-01T00:00:00Z"
IMAGE = {"original": {"url": "https://images.invalid/a.jpg", "height": 6, "width": 8}}


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    """Test tables: client 7 owns A, B moved from client 7 to 8, and GONE is only in the targets."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("world"),
        listing_segments=[
            make_segment_row(
                "A",
                "METADATA",
                client_id="7",
                first_published_at=MARCH_TIMESTAMP,
                hashes={"media": ""},
            ),
            make_segment_row(
                "A", "STATE", data={"M": {"type": {"S": "Approved"}}, "stage": "x"}
            ),
            make_segment_row(
                "A",
                "PRICE",
                data={"amounts": {"sale": 5}},
                client_id="7",
                quality_score=1.0,
            ),
            make_segment_row(
                "A", "DESCRIPTION", data={"edited": True}, description={"en": "Flat"}
            ),
            make_segment_row(
                "A", "MEDIA", data={"images": [IMAGE, None]}, created_at=MARCH_TIMESTAMP
            ),
            make_segment_row("B", "METADATA", 1, client_id="7"),
            make_segment_row("B", "METADATA", 2, client_id="8"),
            make_segment_row("B", "MEDIA", data={"images": [IMAGE] * 600}),
        ],
        client_references=[
            {
                "pk": "REFERENCE#a",
                "sk": "CLIENT#7",
                "client_id": "7",
                "listing_id": "A",
            },
            {
                "pk": "REFERENCE#b",
                "sk": "CLIENT#7",
                "client_id": "7",
                "listing_id": "B",
            },
        ],
        catalog_segments=[
            make_catalog_row("AE#A", "PRICE", version=9, category="left over"),
            make_catalog_row("AE#A", "AMENITIES"),
            make_catalog_row("AE#GONE", "STATE"),
            make_catalog_row("SA#A", "PRICE"),
        ],
        catalog_references=[
            {
                "pk": "AE#REFERENCE#x",
                "sk": "CLIENT#7",
                "client_id": "7",
                "catalog_id": "AE#A",
            },
            {
                "pk": "AE#REFERENCE#y",
                "sk": "CLIENT#0",
                "client_id": "0",
                "catalog_id": "AE#GONE",
            },
        ],
        search_documents=[
            make_document_row(
                "A", data='{"price":{"amounts":{"sale":"4"}}}', version=1
            ),
            make_document_row("B", "media", data='{"images":[]}', version=2),
            make_document_row("GONE", version=3),
        ],
        state_map=[{"source_state": "approved", "catalog_state": "draft"}],
    )


@pytest.fixture
def run(spark, world):
    return rehearsal.new_run(spark, world)


def get_target_tables(run):
    return [run.catalog, run.lookup, run.search, run.tombstones]


def get_written_table_names(run):
    return [table.spec.name for table in get_target_tables(run) if table.is_written()]


def contents(run):
    return [
        row | {"of": table.spec.name}
        for table in get_target_tables(run)
        for row in collect_rows(table.read())
    ]


def with_source(run, source_df, path):
    source_df.write.parquet(str(path))
    return replace(run, locations=replace(run.locations, source_listings=str(path)))


def fail(*args, **kwargs):
    raise OSError("stopped for the test")


def test_migrate_reshapes_rows_reports_counts_and_is_idempotent(run):
    counts = transfer.migrate(run).counts
    expected_counts = dict.fromkeys(["AMENITIES", "ATTRIBUTES"], 0)
    expected_counts |= {
        "REFERENCES": 2,
        "DESCRIPTION": 1,
        "PRICE": 1,
        "METADATA": 2,
        "STATE": 1,
    }
    assert counts == expected_counts
    rows_by_segment = {
        row.pop("segment"): brute_force.without_null_members(row)
        for row in collect_rows(
            run.catalog.read().filter("catalog_id = 'AE#A'").drop("catalog_id")
        )
    }
    assert rows_by_segment == {
        "SEGMENT#AMENITIES": {},
        "SEGMENT#DESCRIPTION": {"version": 1, "description": [("en", "Flat")]},
        "SEGMENT#PRICE": {"data": '{"amounts": {"sale": 5}}'},
        "SEGMENT#STATE": {
            "version": 1,
            "data": '{"type":"draft"}',
            "state_type": "draft",
        },
        "SEGMENT#METADATA": {
            "version": 1,
            "client_id": "7",
            "first_published_at": MARCH_TIMESTAMP,
            "published_at": MARCH_TIMESTAMP,
        },
    }
    first_run_rows = contents(run)
    transfer.migrate(run)
    assert_same_rows(contents(run), first_run_rows)


@pytest.mark.parametrize("column", ["listing_id", "segment"])
def test_migrate_fails_before_writing_when_key_column_is_missing(run, tmp_path, column):
    invalid_run = with_source(run, run.history.rows.drop(column), tmp_path / "source")
    with pytest.raises(InvalidKeyError):
        transfer.migrate(invalid_run)
    assert get_written_table_names(run) == []


def test_migrate_allows_missing_optional_columns(run, tmp_path):
    source_df = run.history.rows.drop(
        "price_type", "type", "reference", "published_at", "web_ids"
    )
    partial_schema_run = with_source(run, source_df, tmp_path / "source")
    assert transfer.migrate(partial_schema_run, steps=["PRICE"]).counts == {"PRICE": 1}
    assert get_written_table_names(run) == ["catalog_segments"]


def test_scoped_migration_fails_when_listing_is_dropped(spark, run, monkeypatch):
    original_catalog_rows = reshape.catalog_rows

    def drop_listing(*args, **kwargs):
        return original_catalog_rows(*args, **kwargs).filter("catalog_id <> 'AE#B'")

    monkeypatch.setattr(reshape, "catalog_rows", drop_listing)
    with pytest.raises(transfer.IncompleteTransferError, match="AE#B"):
        transfer.migrate(run, Scope.of(spark, listings=["A", "B", "unknown"]))
    assert get_written_table_names(run) == []


def test_custom_key_column_names_produce_same_rows(spark, run, world):
    def migrate_and_delete(context):
        transfer.migrate(context)
        return deletion.delete_listings(
            context, Scope.of(spark, listings=["B", "GONE"])
        ).counts

    layouts = {
        "catalog_key": KeyLayout("id", "segment"),
        "lookup_key": KeyLayout("PK", "SK"),
    }
    custom_key_run = replace(rehearsal.new_run(spark, world), **layouts)
    assert migrate_and_delete(custom_key_run) == migrate_and_delete(run)
    expected = [
        row | {"id": row["catalog_id"]} for row in collect_rows(run.catalog.read())
    ]
    assert_same_rows(collect_rows(custom_key_run.catalog.read()), expected)
    renamed_df = run.lookup.read().withColumnsRenamed({"pk": "PK", "sk": "SK"})
    assert_same_rows(
        collect_rows(custom_key_run.lookup.read()), collect_rows(renamed_df)
    )


def test_clean_first_removes_only_stale_rows_in_scope(spark, run):
    transfer.migrate(run, Scope.of(spark, listings=[" A", "A"]), clean_first=True)
    assert values(run.catalog.read(), "catalog_id") == ["AE#A"] * 4 + [
        "AE#GONE",
        "SA#A",
    ]
    assert values(run.lookup.read(), "pk") == ["AE#REFERENCE#a", "AE#REFERENCE#y"]


def test_validation_error_does_not_fail_migration(run, monkeypatch, caplog):
    monkeypatch.setattr(transfer, "validate_catalog", fail)
    result = transfer.migrate_and_validate(run, steps=["PRICE"])
    assert (result.outcome, result.report) == (Outcome.MIGRATED, None)
    assert get_written_table_names(run) == ["catalog_segments"]
    assert "validating it failed" in caplog.text


def test_delete_without_ids_is_refused(spark, run):
    empty_clients_df = spark.createDataFrame([], "client_id string")
    results = [
        deletion.delete_listings(run, Scope.of(spark, listings=[" ", ""])),
        deletion.delete_listings(run, Scope(client_ids=empty_clients_df)),
        deletion.delete_segments(run, Scope(), CATALOG_SEGMENTS),
        deletion.offboard(run, empty_clients_df),
    ]
    assert {result.outcome for result in results} == {Outcome.REFUSED}
    assert get_written_table_names(run) == []


def test_delete_listings_is_idempotent(spark, run):
    scope = Scope.of(spark, listings=["A", "unknown"])
    counts_per_run = [deletion.delete_listings(run, scope).counts for _ in range(2)]
    assert [list(counts.values()) for counts in counts_per_run] == [[2, 1], [0, 0]]
    assert values(run.catalog.read(), "catalog_id") == ["AE#GONE", "SA#A"]


def test_delete_removes_references_for_client_without_listings(spark, run):
    counts = deletion.delete_listings(run, Scope.of(spark, clients=["0"])).counts
    assert counts == {"catalog_segments": 0, "catalog_references": 1}


def test_delete_country_removes_selected_segments_or_all_rows(run):
    assert deletion.delete_country(run, [PRICE]).counts == {"catalog_segments": 1}
    assert deletion.delete_country(run).counts == {
        "catalog_segments": 2,
        "catalog_references": 2,
    }
    assert values(run.catalog.read(), "catalog_id") == ["SA#A"]


def test_truncate_is_idempotent_and_preserves_schema(run):
    assert [
        deletion.truncate(run.search).counts["search_documents"] for _ in range(2)
    ] == [3, 0]
    assert run.search.read().schema == run.search.spec.schema


def test_withdraw_writes_tombstones_before_delete_and_completes_on_rerun(
    run, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "delete", fail)
        deletion.withdraw_from_search(run, status="listing.deleted")
    assert get_written_table_names(run) == ["search_tombstones"]

    assert (
        deletion.withdraw_from_search(run, status="listing.deleted").outcome
        is Outcome.DELETED
    )
    assert deletion.withdraw_from_search(run).outcome is Outcome.STOPPED
    expected_events = [("A", "listing.deleted"), ("GONE", "listing.deleted")]
    assert values(run.tombstones.read(), "pk", "status") == expected_events
    assert values(run.search.read(), "pk", "sk") == [("B", "SEGMENT#media")]


def test_offboard_skips_listings_reassigned_to_another_client(spark, run):
    client_ids = Scope.of(spark, clients=["7"]).client_ids
    deletion.offboard(run, client_ids)
    assert values(run.tombstones.read(), "pk") == ["A"]
    first_run_rows = contents(run)
    deletion.offboard(run, client_ids)
    assert_same_rows(contents(run), first_run_rows)


def test_catalog_report_includes_samples_only_for_discrepancies(spark, run):
    required_sections = {
        "summary",
        "counts-by-segment",
        "id-mapping",
        "state-mapping-counts",
    }
    required_sections.add("per-segment-shape")
    report = Path(validation.validate_catalog(run).report)
    assert report.match("catalog/AE/20250701T000000Z-*")
    sample_sections = {"missing-pairs-sample", "state-mapping-mismatches"}
    assert {
        path.name for path in report.iterdir()
    } == required_sections | sample_sections
    [summary] = read_report_rows(report, "summary")
    assert (summary["country"], summary["missing_pairs"], summary["extra_pairs"]) == (
        "AE",
        4,
        2,
    )
    assert [
        row["position"] for row in read_report_rows(report, "missing-pairs-sample")
    ] == [1, 2, 3, 4]
    assert len(read_report_rows(report, "per-segment-shape")) == 16

    scoped_result = validation.validate_catalog(run, Scope.of(spark, listings=["GONE"]))
    assert {
        path.name for path in Path(scoped_result.report).iterdir()
    } == required_sections
    assert (
        scoped_result.counts["source_rows"],
        scoped_result.counts["target_rows"],
    ) == (0, 1)
    assert get_written_table_names(run) == []


def test_search_report_lists_all_discrepancies(run):
    report = validation.validate_search(run).report

    def read_section(section, *columns):
        return sorted(
            tuple(row[name] for name in columns)
            for row in read_report_rows(report, section)
        )

    assert read_section("missing", "section", "listing_id") == [
        ("catalog", "B"),
        ("media", "A"),
    ]
    assert read_section("mismatches", "section", "listing_id") == [
        ("catalog", "A"),
        ("media", "B"),
    ]
    by_field = read_section("mismatches-by-field", "section", "field", "differing")
    assert {
        ("catalog", "price", 1),
        ("catalog", "state", 0),
        ("media", "images", 1),
    } < {*by_field}
    assert ("media", 0, 1) in read_section("summary", "section", "images", "oversized")
    assert get_written_table_names(run) == []


def test_validation_counts_null_keys_and_duplicates_with_join_semantics(spark, tables):
    source_row = make_segment_row("A", "STATE", data={"type": "live"})
    target_row = make_catalog_row("AE#A", "STATE", state_type="LIVE")
    data_dir = tables(
        listing_segments=[
            source_row,
            source_row,
            make_segment_row(None, "METADATA"),
            make_segment_row("A", "METADATA"),
        ],
        catalog_segments=[
            target_row,
            target_row,
            make_catalog_row("AE#B", "STATE"),
            make_catalog_row(None, "STATE"),
        ],
        search_documents=[
            make_document_row("A"),
            make_document_row("A"),
            make_document_row(None),
        ],
    )
    run = rehearsal.new_run(spark, data_dir)
    catalog_result = validation.validate_catalog(run)
    assert catalog_result.counts == {
        **{"source_rows": 6, "target_rows": 3, "expected_pairs": 4, "present_pairs": 2},
        **{"missing_pairs": 2, "extra_pairs": 1, "state_mismatches": 0},
    }
    sample = read_report_rows(catalog_result.report, "missing-pairs-sample")
    assert [(row["catalog_id"], row["missing_total"]) for row in sample] == [
        (None, 2),
        ("AE#A", 2),
    ]
    state_counts = read_report_rows(catalog_result.report, "state-mapping-counts")
    assert sorted(tuple(row.values()) for row in state_counts) == [
        ("(none)", 0, 1),
        ("live", 2, 2),
    ]
    search_df = validation.validate_search(run).details
    assert values(
        search_df, "section", "source_records", "destination_records", "migrated"
    ) == [
        ("catalog", 3, 3, 2),
        ("media", 0, 0, 0),
        ("total", 3, 3, 2),
    ]


@pytest.mark.parametrize("seeds", [{}, {"catalog_seed": None, "search_seed": None}])
def test_validating_empty_tables_reports_zeros(spark, tables, seeds):
    run = rehearsal.new_run(spark, tables())
    run = replace(run, locations=replace(run.locations, **seeds))
    catalog_result = validation.validate_catalog(run)
    search_result = validation.validate_search(run)
    assert {*catalog_result.counts.values(), *search_result.counts.values()} == {0}
    shapes = read_report_rows(catalog_result.report, "per-segment-shape")
    assert [row["row_count"] for row in shapes] == [0] * 16
    assert [
        row["compared"]
        for row in read_report_rows(search_result.report, "mismatches-by-field")
    ] == [0] * 8
