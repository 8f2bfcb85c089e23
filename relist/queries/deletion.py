"""Queries that delete from the target tables. Results are read back from the written output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.model import AMENITIES, PRICE, Country
from relist.operators.keys import flag_existing, union_by_name
from relist.operators.scopes import Scope
from relist.plans import deletion
from relist.plans.run import Run
from relist.queries import rehearsal
from relist.tables import CATALOG, LOOKUP, SEARCH, TOMBSTONES


def _read_remaining_rows(run: Run) -> DataFrame:
    return union_by_name(
        [
            CATALOG.labelled(run.catalog.read(), "created_at"),
            LOOKUP.labelled(run.lookup.read(), "created_at"),
        ]
    )


def delete_only_listings(
    spark: SparkSession, data_dir: str, scope: str = "withdrawn"
) -> DataFrame:
    """Delete in-scope listings from the catalog and lookup tables; return the remaining rows."""
    run = rehearsal.new_run(spark, data_dir)
    deletion.delete_listings(
        run, Scope(listing_ids=rehearsal.listing_ids(spark, data_dir, scope))
    )
    return _read_remaining_rows(run)


def delete_only_clients(
    spark: SparkSession, data_dir: str, scope: str = "offboarded"
) -> DataFrame:
    """Delete in-scope clients' listings and references; return the remaining rows."""
    run = rehearsal.new_run(spark, data_dir)
    deletion.delete_listings(
        run, Scope(client_ids=rehearsal.client_ids(spark, data_dir, scope))
    )
    return _read_remaining_rows(run)


def delete_all_for_country(
    spark: SparkSession, data_dir: str, country: str = "sa"
) -> DataFrame:
    """Delete a country's rows from the catalog and lookup tables; return the remaining rows."""
    run = rehearsal.new_run(spark, data_dir, Country.parse(country))
    deletion.delete_country(run)
    return _read_remaining_rows(run)


def delete_chosen_segments(
    spark: SparkSession,
    data_dir: str,
    scope: str = "pilot",
    segments: Sequence[str] = (PRICE, AMENITIES),
) -> DataFrame:
    """Delete the given segments of in-scope listings; return the remaining catalog rows."""
    run = rehearsal.new_run(spark, data_dir)
    listing_scope = Scope(listing_ids=rehearsal.listing_ids(spark, data_dir, scope))
    deletion.delete_segments(run, listing_scope, segments)
    return run.catalog.read().selectExpr(*CATALOG.key, "version", "updated_at")


def offboard_clients(
    spark: SparkSession, data_dir: str, scope: str = "offboarded"
) -> DataFrame:
    """Delete offboarded clients from all three targets; return deletion counts per client."""
    client_ids = rehearsal.client_ids(spark, data_dir, scope)
    return deletion.offboard(rehearsal.new_run(spark, data_dir), client_ids).details


def _with_remaining_row_count(tombstones_df: DataFrame, run: Run) -> DataFrame:
    counts_df = run.search.read().groupBy("pk").agg(F.expr("count(*) AS rows_left"))
    return tombstones_df.join(counts_df, "pk", "left").fillna({"rows_left": 0})


def _delete_and_get_tombstones(run: Run, scope: Scope) -> DataFrame:
    changes = deletion.withdraw_from_search(run, scope).changes
    tombstones_df = changes[TOMBSTONES.name].rows
    before_df = changes[SEARCH.name].before
    return _with_remaining_row_count(
        flag_existing(tombstones_df, before_df, SEARCH.key, "existed"), run
    )


def search_delete_listings(
    spark: SparkSession, data_dir: str, scope: str = "withdrawn"
) -> DataFrame:
    """Delete in-scope listings from search; return their tombstones and remaining row counts."""
    listing_scope = Scope(listing_ids=rehearsal.listing_ids(spark, data_dir, scope))
    return _delete_and_get_tombstones(rehearsal.new_run(spark, data_dir), listing_scope)


def search_delete_clients(
    spark: SparkSession, data_dir: str, scope: str = "offboarded"
) -> DataFrame:
    """Delete in-scope clients' listings from search only; return their tombstones."""
    client_scope = Scope(client_ids=rehearsal.client_ids(spark, data_dir, scope))
    return _delete_and_get_tombstones(rehearsal.new_run(spark, data_dir), client_scope)


def search_delete_country(
    spark: SparkSession, data_dir: str, country: str = "SA"
) -> DataFrame:
    """Delete a country's listings from search; return their tombstones and previous versions."""
    run = rehearsal.new_run(spark, data_dir, Country.parse(country))
    changes = deletion.withdraw_from_search(run).changes
    previous_df = changes[SEARCH.name].before.selectExpr(
        *SEARCH.key, "version AS previous_version"
    )
    return _with_remaining_row_count(
        changes[TOMBSTONES.name].rows.join(previous_df, list(SEARCH.key)), run
    )


def purge_search_country(
    spark: SparkSession, data_dir: str, country: str = "SA"
) -> DataFrame:
    """Purge a country's search rows without writing tombstones; return the remaining rows."""
    run = rehearsal.new_run(spark, data_dir, Country.parse(country))
    deletion.purge_search_country(run)
    return run.search.read().selectExpr(
        "* EXCEPT (data)", "cast(length(data) AS bigint) AS data_chars"
    )


def truncate_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the search table; return row counts and column names to show it is readable."""
    table = rehearsal.new_run(spark, data_dir).search
    deleted_count = deletion.truncate(table).counts[SEARCH.name]
    truncated_df = table.read()
    counts_df = truncated_df.selectExpr(
        f"{deleted_count:d}L AS rows_deleted", "count(*) AS rows_left"
    )
    return counts_df.withColumn("column_names", F.lit(truncated_df.columns))
