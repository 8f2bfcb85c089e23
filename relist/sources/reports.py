"""JSON reports, written to one folder per country and run timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from relist.model import Country
from relist.session import run_concurrently


def build_report_path(
    root: str, report_name: str, country: Country, run_time: datetime
) -> str:
    """Build a run's report path. A random suffix keeps reruns from reusing an earlier path."""
    timestamp = run_time.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")
    return (
        f"{root.rstrip('/')}/{report_name}/{country.code}/{timestamp}-{uuid4().hex[:8]}"
    )


def write_reports(
    spark: SparkSession, folder: str, sections: Mapping[str, DataFrame]
) -> None:
    """Write each section in full as JSON Lines to a subfolder named after it."""
    write_actions = (
        partial(df.write.json, f"{folder}/{name}", ignoreNullFields=False)
        for name, df in sections.items()
    )
    run_concurrently(spark, *write_actions)
