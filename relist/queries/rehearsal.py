"""Helpers for setting up a run from a directory of tables stored under their standard names."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from relist import tables
from relist.model import Country
from relist.operators import scopes
from relist.operators.history import History
from relist.plans.run import Locations, Run
from relist.sources.folders import new_folder

# Rehearsal runs write this fixed timestamp instead of the current time to keep results comparable.
REHEARSAL_TIME = datetime(2025, 7, 1, tzinfo=UTC)

# One country per source format: flat table, typed table and raw export.
FLAT_COUNTRY = Country("AE")
TYPED_COUNTRY = Country("SA")
EXPORT_COUNTRY = Country("BH")

TYPED_SOURCE = "legacy_segments"


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, spec: tables.TableSpec) -> DataFrame:
    return spec.read(spark, get_table_path(data_dir, spec.name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that inspect the schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def history(spark: SparkSession, data_dir: str) -> History:
    return History(read(spark, data_dir, tables.LISTINGS))


def listing_ids(spark: SparkSession, data_dir: str, scope_name: str) -> DataFrame:
    return scopes.listing_ids(read(spark, data_dir, tables.RUN_SCOPES), scope_name)


def client_ids(spark: SparkSession, data_dir: str, scope_name: str) -> DataFrame:
    return scopes.client_ids(read(spark, data_dir, tables.RUN_SCOPES), scope_name)


def locations(spark: SparkSession, data_dir: str) -> Locations:
    """Return locations for the sources in `data_dir` and for new targets seeded from it."""
    output_dir = new_folder(spark, "rehearsal")
    return Locations(
        source_listings=get_table_path(data_dir, tables.LISTINGS.name),
        source_references=get_table_path(data_dir, tables.REFERENCES.name),
        state_map=get_table_path(data_dir, tables.STATE_MAP.name),
        catalog_table=f"{output_dir}/{tables.CATALOG.name}",
        catalog_seed=get_table_path(data_dir, tables.CATALOG.name),
        lookup_table=f"{output_dir}/{tables.LOOKUP.name}",
        lookup_seed=get_table_path(data_dir, tables.LOOKUP.name),
        search_table=f"{output_dir}/{tables.SEARCH.name}",
        search_seed=get_table_path(data_dir, tables.SEARCH.name),
        tombstone_table=f"{output_dir}/{tables.TOMBSTONES.name}",
        report_dir=f"{output_dir}/reports",
    )


def new_run(spark: SparkSession, data_dir: str, country: Country = FLAT_COUNTRY) -> Run:
    return Run(spark, country, locations(spark, data_dir), REHEARSAL_TIME)


def new_typed_run(spark: SparkSession, data_dir: str) -> Run:
    typed_locations = replace(
        locations(spark, data_dir),
        source_listings=get_table_path(data_dir, TYPED_SOURCE),
    )
    return Run(spark, TYPED_COUNTRY, typed_locations, REHEARSAL_TIME, typed_source=True)
