"""Jobs that ingest a raw key-value store export and migrate a country directly from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.operators.history import History
from relist.operators.layouts import decode_export
from relist.plans.run import Outcome, Result, Run, index_by_table, job
from relist.plans.transfer import stage_segments
from relist.sources.keyed_table import KeyedTable
from relist.tables import EXPORT_LINES, LISTINGS, LOADED_LINES


def items(loaded_df: DataFrame) -> DataFrame:
    """Return the valid rows of a `LOADED_LINES` table as a segment table."""
    return loaded_df.filter("status = 'ok'").selectExpr(
        "line_id", *LISTINGS.columns, "undeclared"
    )


def get_quarantined_lines(loaded_df: DataFrame) -> DataFrame:
    """Return the invalid rows of a `LOADED_LINES` table, with their raw body and status."""
    return loaded_df.filter("status <> 'ok'").selectExpr(
        *EXPORT_LINES.columns, "status"
    )


@job
def ingest(lines_df: DataFrame, location: str) -> Result:
    """Load an export into a `LOADED_LINES` table, partitioned by status.

    Invalid lines never fail the load, and a rerun overwrites valid and quarantined lines together.
    `details` holds all lines.
    """
    decoded_df = decode_export(lines_df).withColumn(
        "body", F.expr("if(status = 'ok', NULL, body)")
    )
    metric_exprs = {
        "items": "count_if(status = 'ok')",
        "quarantined": "count_if(status <> 'ok')",
    }
    change = KeyedTable(lines_df.sparkSession, LOADED_LINES, location).replace(
        decoded_df, metric_exprs
    )
    return Result(Outcome.LOADED, change.metrics, details=change.rows)


@job
def migrate_export(run: Run, lines_df: DataFrame, lines_location: str) -> Result:
    """Upsert an export's latest rows into the catalog, breaking ties by highest `line_id`."""
    ingest_result = ingest(lines_df, lines_location)
    history = History(
        items(ingest_result.details), order=("row_time", "version", "line_id")
    )
    change = stage_segments(run, history, carry=["line_id"]).commit()
    counts = ingest_result.counts | change.metrics
    return replace(
        ingest_result,
        outcome=Outcome.MIGRATED,
        counts=counts,
        changes=index_by_table(change),
    )
