"""Queries that validate the existing target tables in the data directory against the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relist.operators import catalog_checks, estimates, search_checks
from relist.operators.keys import aggregate_metrics
from relist.operators.orphans import find_orphan_rows
from relist.operators.scopes import FULL_SCOPE, Scope
from relist.plans import deliveries, validation
from relist.queries import rehearsal
from relist.queries.rehearsal import FLAT_COUNTRY
from relist.sources.folders import new_folder
from relist.tables import CATALOG, LOOKUP, REFERENCES, SEARCH


def _read_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_checks.get_country_rows(
        rehearsal.read(spark, data_dir, CATALOG), FLAT_COUNTRY
    )


def _read_source_and_target_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    run = rehearsal.new_run(spark, data_dir)
    return (
        catalog_checks.source_states(run.history, run.states),
        catalog_checks.target_states(run.history, _read_catalog_rows(spark, data_dir)),
    )


def validate_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog validation report and return its counts per segment."""
    return validation.validate_catalog(rehearsal.new_run(spark, data_dir)).details


def validate_catalog_scope(
    spark: SparkSession, data_dir: str, scope: str = "pilot"
) -> DataFrame:
    """Write the catalog validation report with source and target filtered to a listing scope."""
    listing_scope = Scope(listing_ids=rehearsal.listing_ids(spark, data_dir, scope))
    return validation.validate_catalog(
        rehearsal.new_run(spark, data_dir), listing_scope
    ).details


def missing_pairs_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first keys missing from the catalog, along with the total missing count."""
    history = rehearsal.history(spark, data_dir)
    target_df = _read_catalog_rows(spark, data_dir)
    missing_df = catalog_checks.find_missing_keys(history, target_df, FLAT_COUNTRY)
    return catalog_checks.get_first_keys(missing_df, validation.MISSING_SAMPLE_SIZE)


def state_mapping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per state in the source (after state mapping) and in the catalog."""
    return catalog_checks.state_counts(*_read_source_and_target_states(spark, data_dir))


def state_mapping_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose catalog state does not match their mapped source state."""
    return catalog_checks.state_mismatches(
        catalog_checks.compare_states(*_read_source_and_target_states(spark, data_dir))
    )


def catalog_shape_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog rows in each segment that have the segment's required content."""
    target_df = catalog_checks.with_state_fields(_read_catalog_rows(spark, data_dir))
    return catalog_checks.shape_check_counts(
        aggregate_metrics(target_df, catalog_checks.SHAPE_AGGREGATES)
    )


def newer_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows that a migration would overwrite with older source data."""
    history = rehearsal.history(spark, data_dir)
    target_df = _read_catalog_rows(spark, data_dir)
    return catalog_checks.find_newer_target_rows(history, target_df)


def metadata_hash_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect content drift between source and catalog by comparing their stored hashes."""
    history = rehearsal.history(spark, data_dir)
    target_df = _read_catalog_rows(spark, data_dir)
    return catalog_checks.find_hash_mismatches(history, target_df)


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup keys that do not match the source or have a dangling catalog reference."""
    table_dfs = (
        rehearsal.read(spark, data_dir, spec) for spec in (REFERENCES, LOOKUP, CATALOG)
    )
    return catalog_checks.find_reference_errors(*table_dfs, FLAT_COUNTRY)


def orphan_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog, lookup and search rows whose listing no longer exists in the source."""
    target_dfs = (
        rehearsal.read(spark, data_dir, spec) for spec in (CATALOG, LOOKUP, SEARCH)
    )
    return find_orphan_rows(
        rehearsal.history(spark, data_dir), *target_dfs, FLAT_COUNTRY
    )


def _build_search_summary(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    return validation.validate_search(
        rehearsal.new_run(spark, data_dir), scope
    ).details.selectExpr(
        "section",
        "source_records",
        "destination_records",
        "migrated",
        "field_mismatches",
        "stale_records",
        "success_pct",
        "accuracy_pct",
    )


def validate_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search validation report and return its summary."""
    return _build_search_summary(spark, data_dir, FULL_SCOPE)


def validate_search_scope(
    spark: SparkSession, data_dir: str, scope: str = "agencies"
) -> DataFrame:
    """Write the search validation report with source and target filtered to a client scope."""
    client_scope = Scope(client_ids=rehearsal.client_ids(spark, data_dir, scope))
    return _build_search_summary(spark, data_dir, client_scope)


def search_presence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings present in the search table without comparing field values."""
    history = rehearsal.history(spark, data_dir)
    search_df = rehearsal.read(spark, data_dir, SEARCH)
    return search_checks.check_document_presence(
        history, search_df, FLAT_COUNTRY
    ).selectExpr(
        "section",
        "source_records",
        "destination_records",
        "migrated",
        "missing_count",
        "missing_sample",
        "success_pct",
        "failed_pct",
        "images",
        "oversized",
    )


def compare_media_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's images and update timestamp with its media document."""
    history = rehearsal.history(spark, data_dir)
    search_df = rehearsal.read(spark, data_dir, SEARCH)
    return search_checks.compare_media_documents(
        history, search_df, FLAT_COUNTRY
    ).filter("verdict <> 'extra'")


def _build_catalog_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    run = rehearsal.new_run(spark, data_dir)
    search_df = rehearsal.read(spark, data_dir, SEARCH)
    return search_checks.compare_catalog_documents(
        run.history, search_df, run.country, run.states
    )


def compare_catalog_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's timestamp, state, price and category with its catalog document."""
    return _build_catalog_comparison(spark, data_dir).filter("verdict <> 'extra'")


def mismatch_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search mismatches per field using both standard and null-safe comparison."""
    comparison_df = _build_catalog_comparison(spark, data_dir)
    metrics_df = aggregate_metrics(
        comparison_df,
        search_checks.field_mismatch_metrics(search_checks.CATALOG_FIELDS),
    )
    return search_checks.mismatches_by_field(metrics_df, search_checks.CATALOG_FIELDS)


def approx_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing and client counts per segment in source and catalog to check progress."""
    history = rehearsal.history(spark, data_dir)
    target_df = _read_catalog_rows(spark, data_dir)
    return estimates.estimate_segment_counts(history, target_df)


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source keys missing from the catalog by comparing key hashes."""
    history = rehearsal.history(spark, data_dir)
    target_df = _read_catalog_rows(spark, data_dir)
    return estimates.find_missing_keys_by_hash(history, target_df, FLAT_COUNTRY)


def approx_document_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size percentiles per document type for comparison with the size limit."""
    return estimates.estimate_size_quantiles(
        rehearsal.read(spark, data_dir, SEARCH), (50, 90, 95, 99)
    )


def media_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit media document size against image count and predict which documents will be oversized."""
    history = rehearsal.history(spark, data_dir)
    search_df = rehearsal.read(spark, data_dir, SEARCH)
    return deliveries.export_size_model(
        search_df, history, new_folder(spark, "media-size-model")
    )
