"""Jobs that delete listings, agencies and countries from the target tables.

Deletes are idempotent, so an interrupted job can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.model import CATALOG_DOCUMENT
from relist.operators import scopes
from relist.operators.catalog_checks import get_country_rows
from relist.operators.documents import LISTING_UPDATED, filter_documents, tombstones
from relist.operators.keys import semi_join_ids, union_by_name
from relist.operators.scopes import FULL_SCOPE, Scope
from relist.plans.run import Outcome, Result, Run, index_by_table, job
from relist.session import run_concurrently
from relist.sources.keyed_table import Change, KeyedTable


class IncompleteDeletionError(RuntimeError):
    """Raised when a table still contains rows that should have been deleted."""


def _build_deletion_result(
    *changes: Change, details: DataFrame | None = None
) -> Result:
    changes_by_table = index_by_table(*changes)
    counts = {name: change.count for name, change in changes_by_table.items()}
    return Result(Outcome.DELETED, counts, changes_by_table, details)


def _assert_deleted(remaining_df: DataFrame, table: KeyedTable) -> None:
    if not remaining_df.isEmpty():
        raise IncompleteDeletionError(f"{table.location} still holds deleted rows")


@job
def delete_listings(run: Run, scope: Scope) -> Result:
    """Delete a scope from the catalog and the lookup table. A scope without IDs is refused.

    Catalog rows are deleted for the scope's listing IDs or, if there are none, for the listings
    its clients own in the source. Lookup rows are deleted if they match every ID list in the scope.
    """
    if not scope.has_ids():
        return Result(Outcome.REFUSED)
    segments_df = scopes.filter_catalog_rows(
        run.catalog.read(), run.country, run.select(scope).join_side
    )
    references_df = scopes.filter_lookup_rows(run.lookup.read(), run.country, scope)
    changes = run_concurrently(
        run.spark,
        lambda: run.catalog.delete(segments_df),
        lambda: run.lookup.delete(references_df),
    )
    return _build_deletion_result(*changes)


@job
def delete_segments(run: Run, scope: Scope, segments: Sequence[str]) -> Result:
    """Delete only the given segments of the listings in scope so they can be migrated again."""
    if not scope.has_ids():
        return Result(Outcome.REFUSED)
    listings_df = run.select(scope).join_side
    to_delete_df = scopes.filter_catalog_rows(
        run.catalog.read(), run.country, listings_df, segments
    )
    return _build_deletion_result(run.catalog.delete(to_delete_df))


@job
def delete_country(run: Run, segments: Sequence[str] | None = None) -> Result:
    """Delete the country's catalog rows and references, or only its catalog rows in `segments`."""
    predicates = {run.catalog: run.country.has_catalog_id()}
    if segments is None:
        predicates[run.lookup] = run.country.has_reference()
    else:
        predicates[run.catalog] &= F.col("segment").isin(list(segments))
    delete_tasks = (
        partial(table.delete_where, predicate)
        for table, predicate in predicates.items()
    )
    counts = zip(predicates, run_concurrently(run.spark, *delete_tasks))
    return Result(Outcome.DELETED, {table.spec.name: count for table, count in counts})


@job
def withdraw_from_search(
    run: Run, scope: Scope = FULL_SCOPE, status: str = LISTING_UPDATED
) -> Result:
    """Write a tombstone for each listing, then delete its catalog document.

    Defaults to all listings that have a catalog document in the country. Media and other
    documents are not deleted.
    """
    listings_df = run.select(scope).listings
    if listings_df is None:
        published_df = filter_documents(
            run.search.read(), run.country, CATALOG_DOCUMENT
        )
        listings_df = published_df.selectExpr("pk AS listing_id")
    tombstone_change, search_change = _tombstone_and_delete(run, listings_df, status)
    if not tombstone_change.count:
        return Result(
            Outcome.STOPPED, changes=index_by_table(tombstone_change, search_change)
        )
    return _build_deletion_result(tombstone_change, search_change)


def _tombstone_and_delete(
    run: Run, listings_df: DataFrame, status: str
) -> tuple[Change, Change]:
    # Write tombstones first so a retry can still find the documents after a failure between steps.
    tombstone_change = run.tombstones.put(
        tombstones(listings_df, run.country, run.time, status)
    )
    documents_df = run.search.read().filter(f"sk = '{CATALOG_DOCUMENT}'")
    return tombstone_change, run.search.delete(
        semi_join_ids(documents_df, "pk", tombstone_change.rows)
    )


@job
def purge_search_country(run: Run) -> Result:
    """Delete the country's search rows of every document type, without writing tombstones."""
    deleted_count = run.search.delete_where(run.country.has_document())
    _assert_deleted(run.search.read().filter(run.country.has_document()), run.search)
    return Result(Outcome.DELETED, {run.search.spec.name: deleted_count})


@job
def truncate(table: KeyedTable) -> Result:
    """Delete all rows from a table, leaving it readable with its schema intact."""
    row_count = table.read().count()
    table.replace(table.spec.empty(table.spark))
    _assert_deleted(table.read(), table)
    return Result(Outcome.DELETED, {table.spec.name: row_count})


# Metrics in the per-client offboarding summary, in column order.
CLIENT_SUMMARY_METRICS = (
    "listings",
    "catalog_rows",
    "reference_rows",
    "documents_removed",
    "documents_left",
)


@job
def offboard(
    run: Run, client_ids_df: DataFrame, status: str = LISTING_UPDATED
) -> Result:
    """Delete clients (agencies) from all three targets. `details` holds a per-client summary."""
    scope = Scope(client_ids=client_ids_df)
    if not scope.has_ids():
        return Result(Outcome.REFUSED, details=_summarize_by_client(client_ids_df, []))
    selection = run.select(scope)
    client_listings_df = selection.join_side
    documents_df = run.search.read().join(client_listings_df, F.expr("pk = listing_id"))
    segments_df = get_country_rows(run.catalog.read(), run.country).drop("client_id")
    references_df = scopes.filter_lookup_rows(run.lookup.read(), run.country, scope)

    (tombstone_change, search_change), catalog_change, lookup_change = run_concurrently(
        run.spark,
        lambda: _tombstone_and_delete(run, selection.listings, status),
        lambda: run.catalog.delete(
            segments_df.join(client_listings_df, "listing_id"), carry=["client_id"]
        ),
        lambda: run.lookup.delete(references_df, carry=["client_id"]),
    )
    document_metric_sql = (
        f"if(sk = '{CATALOG_DOCUMENT}', 'documents_removed', 'documents_left')"
    )
    metric_dfs = [
        selection.listings.selectExpr("client_id", "'listings' AS item"),
        catalog_change.rows.selectExpr("client_id", "'catalog_rows' AS item"),
        lookup_change.rows.selectExpr("client_id", "'reference_rows' AS item"),
        documents_df.selectExpr("client_id", f"{document_metric_sql} AS item"),
    ]
    summary_df = _summarize_by_client(client_ids_df, metric_dfs)
    return _build_deletion_result(
        catalog_change,
        lookup_change,
        tombstone_change,
        search_change,
        details=summary_df,
    )


def _summarize_by_client(
    client_ids_df: DataFrame, metric_dfs: Sequence[DataFrame]
) -> DataFrame:
    all_clients_df = client_ids_df.selectExpr(
        "client_id", "cast(NULL AS string) AS item"
    )
    count_exprs = (
        F.expr(f"count_if(item = '{metric}') AS {metric}")
        for metric in CLIENT_SUMMARY_METRICS
    )
    return (
        union_by_name([all_clients_df, *metric_dfs])
        .groupBy("client_id")
        .agg(*count_exprs)
    )
