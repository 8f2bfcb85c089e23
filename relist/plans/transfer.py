"""Jobs that migrate a country's listings and references into the catalog and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from relist.model import (
    CATALOG_SEGMENTS,
    REFERENCES_STEP,
    STATE,
    TRANSFER_STEPS,
    segment_name,
)
from relist.operators import reshape, scopes
from relist.operators.catalog_checks import get_country_rows, find_missing_keys
from relist.operators.history import History
from relist.operators.progress import find_log_gaps
from relist.operators.scopes import FULL_SCOPE, Scope
from relist.plans.run import Outcome, Result, Run, Selection, index_by_table, job, log
from relist.plans.validation import validate_catalog
from relist.session import run_concurrently
from relist.sources.keyed_table import Change


class IncompleteTransferError(RuntimeError):
    """Raised when a listing in scope has source rows that were not written."""


@job
def migrate(
    run: Run,
    scope: Scope = FULL_SCOPE,
    steps: Sequence[str] = TRANSFER_STEPS,
    clean_first: bool = False,
) -> Result:
    """Upsert the scope's references and latest segment rows into the targets, replacing whole rows.

    Both changes are staged and validated before either is committed. `clean_first` also deletes
    the scope's existing target rows in the same commit, so readers never see the scope empty.
    `counts` holds the rows written per step, and `details` holds the listings in scope.
    """
    if unknown_steps := set(steps) - set(TRANSFER_STEPS):
        raise ValueError(f"unknown transfer steps: {sorted(unknown_steps)}")
    selection = run.select(scope)
    if selection.is_void:
        return Result(Outcome.STOPPED)

    segments = [
        segment for segment in CATALOG_SEGMENTS if segment_name(segment) in steps
    ]
    staging_tasks = []
    if REFERENCES_STEP in steps:
        staging_tasks.append(
            partial(_stage_references, run, scope, selection, clean_first)
        )
    if segments:
        history = selection.of(run.catalog_source)
        staging_tasks.append(
            partial(stage_segments, run, history, segments, clean_first)
        )
    changes = run_concurrently(run.spark, *staging_tasks)
    run_concurrently(run.spark, *(change.commit for change in changes))
    counts = {
        step: count for change in changes for step, count in change.metrics.items()
    }
    return Result(
        Outcome.MIGRATED, counts, index_by_table(*changes), selection.listings
    )


def stage_segments(
    run: Run,
    history: History,
    segments: Sequence[str] = CATALOG_SEGMENTS,
    clean_first: bool = False,
    carry: Sequence[str] = (),
) -> Change:
    """Stage catalog rows from a history, using one scan and one shuffle for all segments.

    History columns listed in `carry` are passed through to the returned change.
    """
    # Keep rows with a null segment so that they fail key validation.
    segments_sql = ", ".join(f"'{segment}'" for segment in segments)
    source = replace(
        history,
        rows=history.rows.filter(f"segment IS NULL OR segment IN ({segments_sql})"),
    )
    upserts_df = reshape.catalog_rows(
        source.current([*reshape.get_transfer_columns(segments), *carry]),
        run.country,
        run.states if STATE in segments else None,
        segments,
        clean_attributes=not run.typed_source,
        extra=carry,
    )
    to_delete_df = None
    if clean_first:
        segment_filter = None if len(segments) == len(CATALOG_SEGMENTS) else segments
        to_delete_df = scopes.filter_catalog_rows(
            run.catalog.read(), run.country, history.listing_ids, segment_filter
        )
    metric_exprs = {
        segment_name(segment): f"count_if(segment = '{segment}')"
        for segment in segments
    }
    change = run.catalog.stage(
        upserts_df, clearing=to_delete_df, tally=metric_exprs, carry=carry
    )
    if history.listing_ids is not None:
        staged_df = get_country_rows(change.rows, run.country)
        _assert_all_processed(
            find_missing_keys(source, staged_df, run.country).select("catalog_id")
        )
    return change


def _stage_references(
    run: Run, scope: Scope, selection: Selection, clean_first: bool
) -> Change:
    source_df = reshape.source_references(run.references)
    if scope.is_by_clients:
        source_df = scopes.filter_references_by_clients(source_df, scope.client_ids)
    source_df = selection.references(source_df)
    upserts_df = reshape.build_lookup_rows(source_df, run.country)
    to_delete_df = (
        scopes.filter_lookup_rows(run.lookup.read(), run.country, scope)
        if clean_first
        else None
    )
    change = run.lookup.stage(
        upserts_df, clearing=to_delete_df, tally={REFERENCES_STEP: "count(*)"}
    )
    if not scope.is_everything:
        expected_df = source_df.select(
            run.country.prefixed("listing_id").alias("catalog_id")
        ).distinct()
        staged_df = change.puts.select("catalog_id").distinct()
        _assert_all_processed(expected_df.join(staged_df, "catalog_id", "left_anti"))
    return change


def _assert_all_processed(unprocessed_df: DataFrame) -> None:
    if sample_rows := unprocessed_df.take(5):
        sample_ids = ", ".join(sorted({row.catalog_id for row in sample_rows}))
        raise IncompleteTransferError(
            f"listings of the scope were left unprocessed: {sample_ids}"
        )


@job
def migrate_and_validate(
    run: Run, scope: Scope = FULL_SCOPE, steps: Sequence[str] = TRANSFER_STEPS
) -> Result:
    """Migrate, then validate the resulting catalog. Validation errors are logged, not raised."""
    migration_result = migrate(run, scope, steps)
    if migration_result.outcome is not Outcome.MIGRATED:
        return migration_result
    try:
        validation_result = validate_catalog(run, scope)
    except Exception:
        log.exception("the transfer is complete, but validating it failed")
        return migration_result
    counts = migration_result.counts | validation_result.counts
    return replace(
        migration_result,
        counts=counts,
        details=validation_result.details,
        report=validation_result.report,
    )


def get_unfinished_scope(run: Run, scope: Scope, progress_log_df: DataFrame) -> Scope:
    """Restrict a scope to listings with an unfinished step in an interrupted run's progress log."""
    listings_df = (
        run.history.listings() if scope.is_everything else run.select(scope).listings
    )
    return Scope(
        find_log_gaps(progress_log_df, listings_df)
        .filter("gap <> 'unexpected'")
        .select("listing_id")
    )


@job
def put_changes(run: Run, changes: DataFrame) -> Result:
    """Upsert a change feed batch into the catalog, replacing whole rows (last write wins)."""
    change = run.catalog.put(reshape.changes_to_upserts(changes, run.country))
    return Result(Outcome.MIGRATED, {"rows": change.count}, index_by_table(change))
