"""Helpers for comparing query results as multisets of rows."""

import json
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return the values of one column, or tuples of several columns, sorted by repr."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=repr)


def rows_on_disk(directory):
    """Count rows in all Parquet part files under a directory, including unreferenced files."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def read_report_rows(report_dir, section):
    part_files = sorted(Path(report_dir, section).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def run_duckdb_query(statement, data_dir):
    """Run DuckDB SQL on the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return column_names, [dict(zip(column_names, row)) for row in result.fetchall()]


def _to_hashable(value):
    if isinstance(value, dict):
        return "object", *sorted(
            (key, _to_hashable(item)) for key, item in value.items()
        )
    if isinstance(value, (list, tuple)):
        return "list", *map(_to_hashable, value)
    if isinstance(value, bool):
        return "flag", value
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if extra and missing:
        closest = max(missing, key=lambda row: len(set(row) & set(extra[0])))
        actual_diff = set(extra[0]) - set(closest)
        expected_diff = set(closest) - set(extra[0])
        raise AssertionError(
            f"{len(extra)} rows differ; got {actual_diff!s:.900}, wanted {expected_diff!s:.900}"
            f" in {closest!s:.600}"
        )
    assert not extra, f"unexpected rows: {extra[:2]!s:.900}"
    assert not missing, f"missing rows: {missing[:2]!s:.900}"


def parse_json_column(rows, column):
    """Parse a JSON column in each row so that comparisons ignore key order and whitespace."""
    return [
        row | {column: row[column] and json.loads(row[column], parse_float=Decimal)}
        for row in rows
    ]
