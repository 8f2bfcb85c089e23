"""Tests for the CLI: argument handling, exit codes, and the tables each job writes."""

import json
from pathlib import Path

import pytest

from relist import cli
from tests.support import made_up
from tests.support.compare import read_report_rows, values
from tests.support.made_up import (
    LOG_TABLE,
    make_catalog_row,
    make_change_row,
    make_document_row,
    make_segment_row,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    steps = (
        "REFERENCES",
        "AMENITIES",
        "ATTRIBUTES",
        "DESCRIPTION",
        "PRICE",
        "METADATA",
        "STATE",
    )
    log_rows = [
        {"entry_id": entry_id, "step": step, "listing_id": "A", "outcome": "written"}
        for entry_id, step in enumerate(steps)
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("cli"),
        listing_segments=[
            make_segment_row("A", "METADATA", client_id="7"),
            make_segment_row("A", "STATE", state_type="approved"),
            make_segment_row("A", "MEDIA"),
            make_segment_row("B", "METADATA", client_id="8"),
        ],
        client_references=[{"pk": "REFERENCE#a", "sk": "CLIENT#7", "listing_id": "A"}],
        catalog_segments=[
            make_catalog_row("AE#A", "PRICE"),
            make_catalog_row("AE#B", "PRICE"),
        ],
        search_documents=[make_document_row("A")],
        segment_changes=[make_change_row(1, "A", "METADATA", "REMOVE")],
        run_scopes=[
            {"scope_name": "some", "id_kind": "client", "id_text": " 8"},
            {"scope_name": "blank", "id_kind": "listing", "id_text": " "},
        ],
        **{LOG_TABLE: log_rows},
    )


@pytest.fixture
def launch(spark, data_dir, tmp_path, capsys, monkeypatch):
    """Run a job with all default options not in `without`; return its exit code and result."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    defaults = {
        "COUNTRY": " ae ",
        "SOURCE_LISTINGS": f"{data_dir}/listing_segments.parquet",
        "SOURCE_REFERENCES": f"{data_dir}/client_references.parquet",
        "CATALOG_SEED": f"{data_dir}/catalog_segments.parquet",
        "SEARCH_SEED": f"{data_dir}/search_documents.parquet",
        "CATALOG_TABLE": f"{tmp_path}/catalog",
        "LOOKUP_TABLE": f"{tmp_path}/lookup",
        "SEARCH_TABLE": f"{tmp_path}/search",
        "REPORT_DIR": f"{tmp_path}/reports",
    }

    def run_job(job, *arguments, without=()):
        options = [
            f"--{name}={value}"
            for name, value in defaults.items()
            if name not in without
        ]
        exit_code = cli.main([job, *options, *arguments])
        return exit_code, json.loads(capsys.readouterr().out)

    return run_job


def folders(path):
    return sorted(child.name for child in path.iterdir())


@pytest.mark.parametrize(
    ("arguments", "missing"),
    [
        (["catalog"], "COUNTRY"),
        (["catalog"], "LOOKUP_TABLE"),
        (["catalog"], "SOURCE_LISTINGS"),
        (["catalog", "--DELETE_ONLY=1", "--CLIENT_IDS=7"], "SOURCE_LISTINGS"),
        (["catalog", "--SCOPE=some"], "SCOPE_TABLE"),
        (["search"], "MODE"),
        *(
            (["search", "--MODE", m], "SEARCH_TABLE")
            for m in ("search", "search-delete", "delete")
        ),
    ],
)
def test_missing_argument_fails_before_job_runs(
    launch, tmp_path, capsys, arguments, missing
):
    with pytest.raises(SystemExit) as exc_info:
        launch(*arguments, without=[missing])
    assert exc_info.value.code == 2
    assert missing in capsys.readouterr().err.splitlines()[-1]
    assert folders(tmp_path) == []


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("catalog --CLEAN_FIRST=true --LISTING_ID=A", "unrecognized"),
        ("catalog --CLEAN_FIRST=true --LISTING_ID", "unrecognized"),
        ("catalog --DELETE_ONLY --LISTING_IDS=A", "expected one argument"),
        ("catalog --SCOPE=smoe", "no scope is named 'smoe'"),
        ("catalog --LISTING_SCOPE=smoe", "no scope is named 'smoe'"),
        (
            "search --MODE=search --LISTING_SCOPE=some --CLIENT_SCOPE=some",
            "has a listing_id",
        ),
    ],
)
def test_invalid_option_or_scope_fails(
    launch, data_dir, tmp_path, capsys, arguments, complaint
):
    job, *options = arguments.split()
    with pytest.raises(SystemExit):
        launch(job, f"--SCOPE_TABLE={data_dir}/run_scopes.parquet", *options)
    assert complaint in capsys.readouterr().err
    assert folders(tmp_path) == []


@pytest.mark.parametrize(
    "arguments",
    [
        "search --MODE=search-delete --SCOPE=blank",
        "search --MODE=search-delete --LISTING_IDS",
        "search --MODE=delete --LISTING_IDS=x",
        "catalog --CLEAN_FIRST=true --CLIENT_IDS=,",
    ],
)
def test_delete_with_empty_or_ignored_scope_is_refused(
    launch, data_dir, tmp_path, arguments
):
    job, *options = arguments.split()
    exit_code, result = launch(
        job, f"--SCOPE_TABLE={data_dir}/run_scopes.parquet", *options
    )
    assert (exit_code, result["outcome"], folders(tmp_path)) == (1, "refused", [])


@pytest.mark.parametrize("flag", [["--DELETE_ONLY", "Yes"], ["--DELETE_ONLY=1"]])
def test_delete_without_ids_is_refused(launch, tmp_path, flag):
    exit_code, result = launch("catalog", *flag, "--LISTING_IDS= , ")
    assert (exit_code, result["outcome"], folders(tmp_path)) == (1, "refused", [])


def test_delete_only_takes_precedence_over_clean_first(launch):
    exit_code, result = launch(
        "catalog", "--CLEAN_FIRST=true", "--DELETE_ONLY=TRUE", "--CLIENT_IDS=7,9"
    )
    assert (exit_code, result["outcome"], result["counts"]["catalog_segments"]) == (
        0,
        "deleted",
        1,
    )


@pytest.mark.parametrize(
    ("arguments", "counts"),
    [
        ("--ONLY_STATE=true --DELETE_ALL=true", {"STATE": 1}),
        (
            "--ONLY_STATE=true --CATALOG_KEY=PK,SK --BUCKETS=3 --CLEAN_FIRST",
            {"STATE": 1},
        ),
        (
            "--SEGMENTS=METADATA --SCOPE=some --SCOPE_TABLE={}/run_scopes.parquet",
            {"METADATA": 1},
        ),
        ("--SEGMENTS=METADATA --LISTING_IDS=A --RUN_ALL=true", {"METADATA": 2}),
        (f"--SEGMENTS=METADATA --RESUME_LOG={{}}/{LOG_TABLE}.parquet", {"METADATA": 1}),
    ],
)
def test_options_control_migration_scope(launch, data_dir, arguments, counts):
    _, result = launch(
        "catalog", *(argument.format(data_dir) for argument in arguments.split())
    )
    assert (result["outcome"], result["counts"]) == ("migrated", counts)


@pytest.mark.parametrize(
    ("mode", "touched"),
    [
        ("Search", ["search"]),
        ("search-media", ["search"]),
        ("search-delete", ["search", "search_tombstones"]),
        ("DELETE", ["search"]),
        ("validate", ["reports"]),
        ("search-validate", ["reports"]),
        ("anything else", ["catalog", "lookup", "reports"]),
    ],
)
def test_each_mode_writes_only_expected_outputs(launch, tmp_path, mode, touched):
    exit_code, _ = launch("search", "--MODE", mode)
    assert (exit_code, folders(tmp_path)) == (0, touched)


def test_offboarding_requires_client_ids_and_reports_per_client(launch):
    assert launch("offboard", "--LISTING_IDS=A")[0] == 1
    [report_row] = read_report_rows(
        launch("offboard", "--CLIENT_IDS=7")[1]["report"], "accounts"
    )
    assert (report_row["client_id"], report_row["documents_removed"]) == ("7", 1)


def test_migrates_export_directory_and_exports_catalog_items(launch, tmp_path):
    item = {"listing_id": {"S": "C"}, "segment": {"S": "SEGMENT#PRICE"}}
    Path(tmp_path, "export").mkdir()
    Path(tmp_path, "export", "part.json").write_text(
        json.dumps({"Item": item}) + "\n{}\n"
    )
    arguments = (f"--EXPORT_DIR={tmp_path}/export", f"--LINES_TABLE={tmp_path}/lines")
    counts = launch("export", *arguments)[1]["counts"]
    assert (counts["PRICE"], counts["quarantined"]) == (1, 1)
    assert launch("items", f"--OUTPUT_DIR={tmp_path}/items")[1]["counts"] == {
        "items": 3
    }


def test_delivers_synced_catalog_with_custom_key_columns(
    spark, launch, data_dir, tmp_path
):
    stream_args = (
        f"--FEED={data_dir}/segment_changes.parquet",
        f"--CHECKPOINT={tmp_path}/checkpoint",
    )
    launch("stream", "--KEEP=catalog", f"--TABLE={tmp_path}/catalog", *stream_args)
    deliver_args = ("--HASH_KEY=PK", "--RANGE_KEY=SK", f"--OUTPUT_DIR={tmp_path}/out")
    launch("deliver", "--TARGET=catalog", *deliver_args, without=["CATALOG_SEED"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert values(output_df, "PK", "SK") == [
        ("AE#A", "SEGMENT#PRICE"),
        ("AE#B", "SEGMENT#PRICE"),
    ]
