"""Queries that run CLI commands in isolation, each against its own copies of the target tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from relist import cli
from relist.operators.keys import union_by_name
from relist.plans.run import Result, Run
from relist.queries import rehearsal
from relist.session import run_concurrently
from relist.sources.folders import Folder
from relist.sources.keyed_table import KeyedTable
from relist.tables import RUN_SCOPES

CATALOG_RUNS = {
    "guard": ("--DELETE_ONLY", "yes"),
    "wipe": ("--DELETE_ONLY=TRUE", "--DELETE_ALL=1", "--SCOPE=mixed"),
    "both": ("--DELETE_ONLY=true", "--LISTING_SCOPE=mixed", "--CLIENT_SCOPE=mixed"),
    "nobody": ("--DELETE_ONLY", "no", "--CLIENT_SCOPE", "strangers"),
}

SEARCH_MODES = (
    "search",
    "search-delete",
    "DELETE",
    "validate",
    "search-validate",
    "migrate",
)


def _run_cli_job(run: Run, job_name: str, args: Sequence[str]) -> Result:
    argv = [
        job_name,
        f"--COUNTRY={run.country.code}",
        f"--RUN_TIME={run.at.isoformat()}",
        *(
            f"--{name.upper()}={location}"
            for name, location in asdict(run.locations).items()
        ),
        *args,
    ]
    return cli.run_job(run.spark, cli.build_parser().parse_args(argv))


def _count_table_rows(**tables: KeyedTable) -> DataFrame:
    # Aggregate each table separately so Spark can reuse the result for runs that didn't modify it.
    counts_df = union_by_name(
        table.read().selectExpr(f"'{name}' AS tally", "count(*) AS held")
        for name, table in tables.items()
    )
    return counts_df.selectExpr(
        *(f"sum(if(tally = '{name}', held, 0)) AS {name}" for name in tables)
    )


def catalog_job_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job's delete flag and guard scenarios; return outcomes and final row counts."""

    def run_scenario(name: str, args: Sequence[str]) -> DataFrame:
        run = rehearsal.new_run(spark, data_dir)
        scope_table_arg = (
            f"--SCOPE_TABLE={rehearsal.get_table_path(data_dir, RUN_SCOPES.name)}"
        )
        scope_args = [scope_table_arg, "--ALLOW_EMPTY_SCOPE=true"]
        outcome = _run_cli_job(run, "catalog", [*scope_args, *args]).outcome
        counts_df = _count_table_rows(
            catalog_rows=run.catalog, reference_rows=run.lookup
        )
        return counts_df.selectExpr(
            f"'{name}' AS run_name", f"'{outcome}' AS outcome", "*"
        )

    return union_by_name(
        run_concurrently(
            spark,
            *(partial(run_scenario, *scenario) for scenario in CATALOG_RUNS.items()),
        )
    )


def search_job_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search job in each mode; return final row counts and whether it wrote a report."""

    def run_mode(mode: str) -> DataFrame:
        run = rehearsal.new_run(spark, data_dir)
        _run_cli_job(run, "search", ["--MODE", mode])
        report_written = any(Folder(spark, run.locations.report_dir).names())
        counts_df = _count_table_rows(
            catalog_rows=run.catalog, reference_rows=run.lookup, search_rows=run.search
        )
        return counts_df.selectExpr(
            f"'{mode}' AS mode", "*", f"{report_written} AS report_written"
        )

    return union_by_name(
        run_concurrently(spark, *(partial(run_mode, mode) for mode in SEARCH_MODES))
    )
