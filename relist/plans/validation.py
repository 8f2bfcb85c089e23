"""Jobs that validate the catalog and search tables against the source. No table is modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.functions.times import format_utc_timestamp
from relist.operators import catalog_checks, search_checks
from relist.operators.history import History
from relist.operators.keys import union_by_name
from relist.operators.scopes import FULL_SCOPE, Scope
from relist.plans.run import Outcome, Result, Run, job
from relist.session import run_concurrently
from relist.sources.folders import MaterializedRows, materialize, filter_with_metrics
from relist.sources.reports import write_reports

# Maximum sample rows in the catalog report, for triage. Counts always cover all rows.
MISSING_SAMPLE_SIZE = 500
MISMATCH_SAMPLE_SIZE = 200

_ROW_COUNTS = ("source_rows", "target_rows")
_PAIR_COUNTS = ("expected_pairs", "present_pairs", "missing_pairs", "extra_pairs")


def _with_run_metadata(run: Run, scope: Scope, df: DataFrame) -> DataFrame:
    metadata_columns = {
        "country": F.lit(run.country.code),
        "run_time": format_utc_timestamp(run.time),
        "scoped": F.lit(not scope.is_everything),
    }
    return df.withColumns(metadata_columns)


@job
def validate_catalog(run: Run, scope: Scope = FULL_SCOPE) -> Result:
    """Write a validation report on the catalog's counts, ID mapping, states and row shapes.

    The scope filters both source and target. `details` holds the counts per segment.
    """
    report_path = run.new_report("catalog")
    history = run.select(scope).of(run.history)
    target_df = catalog_checks.get_country_rows(run.catalog.read(), run.country)
    (segment_counts_df, totals), state_comparison = run_concurrently(
        run.spark,
        lambda: _report_keys(run, scope, history, target_df, report_path),
        lambda: _report_states(
            run,
            history,
            _report_shapes(run, history, target_df, report_path),
            report_path,
        ),
    )
    return Result(
        Outcome.VALIDATED,
        totals | state_comparison.metrics,
        details=segment_counts_df,
        report=report_path,
    )


def _report_keys(
    run: Run, scope: Scope, history: History, target_df: DataFrame, report_path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the key reconciliation report and return the per-segment and total counts."""
    catalog_id = run.country.prefixed("listing_id").alias("catalog_id")
    reconciliation = filter_with_metrics(
        catalog_checks.reconcile_keys(history, target_df),
        catalog_checks.RECONCILIATION_AGGREGATES,
        keep=lambda df: df.filter("held IS NULL").select(catalog_id, "segment"),
    )
    counts_df = catalog_checks.segment_counts(reconciliation.tallies)
    totals_df = counts_df.filter("segment = 'TOTAL'").drop("segment")
    sections = {
        "summary": _with_run_metadata(run, scope, totals_df),
        "counts-by-segment": counts_df.select("segment", *_ROW_COUNTS),
        "id-mapping": counts_df.select("segment", *_PAIR_COUNTS),
    }
    totals = totals_df.first().asDict()
    if missing_count := totals["missing_pairs"]:
        sample_df = catalog_checks.get_first_keys(
            reconciliation.kept, MISSING_SAMPLE_SIZE, missing_count
        )
        sections["missing-pairs-sample"] = sample_df
    write_reports(run.spark, report_path, sections)
    return counts_df, totals


def _report_shapes(
    run: Run, history: History, target_df: DataFrame, report_path: str
) -> DataFrame:
    """Write the row shape report and return the `target_states` computed in the same scan."""
    shape_checks = filter_with_metrics(
        catalog_checks.with_state_fields(history.restrict(target_df)),
        catalog_checks.SHAPE_AGGREGATES,
        keep=lambda scoped_df: catalog_checks.target_states(
            history.only(None), scoped_df
        ),
    )
    shape_counts_df = catalog_checks.shape_check_counts(shape_checks.tallies)
    write_reports(run.spark, report_path, {"per-segment-shape": shape_counts_df})
    return shape_checks.kept


def _report_states(
    run: Run, history: History, target_states_df: DataFrame, report_path: str
) -> MaterializedRows:
    comparison = materialize(
        catalog_checks.compare_states(
            catalog_checks.source_states(history, run.states), target_states_df
        ),
        {"state_mismatches": "count_if(NOT matches)"},
    )
    sections = {
        "state-mapping-counts": catalog_checks.state_counts(
            comparison.rows, target_states_df
        )
    }
    if comparison.metrics["state_mismatches"]:
        mismatches_df = catalog_checks.state_mismatches(comparison.rows).orderBy(
            "listing_id"
        )
        sections["state-mapping-mismatches"] = mismatches_df.limit(MISMATCH_SAMPLE_SIZE)
    write_reports(run.spark, report_path, sections)
    return comparison


def _filter_missing_or_mismatched(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.filter("verdict IN ('missing', 'mismatch')")


@job
def validate_search(run: Run, scope: Scope = FULL_SCOPE) -> Result:
    """Validate the media and catalog documents, reporting every mismatch and missing listing.

    The scope filters both source and target. `details` holds the summary.
    """
    report_path = run.new_report("search")
    history = run.select(scope).of(run.history)
    search_df = run.search.read()
    media_comparison_df = search_checks.compare_media_documents(
        history, search_df, run.country
    )
    catalog_comparison_df = search_checks.compare_catalog_documents(
        history, search_df, run.country, run.states
    )
    media_result, catalog_result = run_concurrently(
        run.spark,
        lambda: filter_with_metrics(
            media_comparison_df,
            search_checks.MEDIA_METRICS,
            keep=_filter_missing_or_mismatched,
        ),
        lambda: filter_with_metrics(
            catalog_comparison_df,
            search_checks.CATALOG_METRICS,
            keep=_filter_missing_or_mismatched,
        ),
    )
    comparisons = {
        "media": (media_result, search_checks.MEDIA_FIELDS),
        "catalog": (catalog_result, search_checks.CATALOG_FIELDS),
    }
    discrepancy_dfs, field_mismatch_dfs = [], []
    for section, (comparison, fields) in comparisons.items():
        section_sql = f"'{section}' AS section"
        discrepancy_dfs.append(comparison.kept.selectExpr(section_sql, "*"))
        mismatch_counts_df = search_checks.mismatches_by_field(
            comparison.tallies, fields
        )
        field_mismatch_dfs.append(mismatch_counts_df.selectExpr(section_sql, "*"))

    metric_names = ("source_records", "migrated", "field_mismatches", "stale_records")
    summary = materialize(
        search_checks.summary(media_result.tallies, catalog_result.tallies),
        {name: f"sum(if(section = 'total', {name}, 0))" for name in metric_names},
    )
    sections = {
        "summary": _with_run_metadata(run, scope, summary.rows),
        "mismatches": union_by_name(discrepancy_dfs).filter("verdict = 'mismatch'"),
        "missing": union_by_name(discrepancy_dfs)
        .filter("verdict = 'missing'")
        .select("section", "listing_id"),
        "mismatches-by-field": union_by_name(field_mismatch_dfs),
    }
    write_reports(run.spark, report_path, sections)
    return Result(
        Outcome.VALIDATED, summary.metrics, details=summary.rows, report=report_path
    )
