"""Check each query against reference SQL, a brute-force implementation, or an error bound."""

from collections import defaultdict

from relist.queries import (
    commands,
    commands_sql,
    deletion,
    deletion_sql,
    layouts,
    layouts_sql,
    listings,
    listings_sql,
    payloads,
    payloads_sql,
    streams,
    streams_sql,
    transfer,
    transfer_sql,
    validation,
    validation_sql,
)
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    parse_json_column,
)

SQL_REFERENCES = {
    transfer.migrate_country: transfer_sql.TARGETS_AFTER_TRANSFER,
    transfer.clean_and_migrate_country: transfer_sql.TARGETS_AFTER_CLEAN_TRANSFER,
    transfer.migrate_into_key_layout: transfer_sql.TARGETS_UNDER_DECLARED_KEYS,
    transfer.migrate_listing_scope: transfer_sql.UPSERTED_KEYS_FOR_LISTINGS,
    transfer.migrate_client_scope: transfer_sql.UPSERTED_KEYS_FOR_CLIENTS,
    transfer.progress_log_gaps: transfer_sql.LOG_GAPS,
    transfer.resume_stopped_run: transfer_sql.UPSERTED_KEYS_ON_RESUME,
    transfer.migrate_references: transfer_sql.MIGRATED_REFERENCES,
    transfer.migrate_amenities: transfer_sql.MIGRATED_AMENITIES,
    transfer.migrate_description: transfer_sql.MIGRATED_DESCRIPTIONS,
    transfer.migrate_price: transfer_sql.MIGRATED_PRICES,
    transfer.migrate_metadata: transfer_sql.MIGRATED_METADATA,
    transfer.migrate_state: transfer_sql.MIGRATED_STATES,
    transfer.migrate_legacy_country: transfer_sql.MIGRATED_TYPED_ROWS,
    transfer.migrate_and_validate: transfer_sql.CHECKS_AFTER_TRANSFER,
    transfer.upsert_catalog_changes: transfer_sql.CATALOG_AFTER_UPSERT,
    deletion.delete_only_listings: deletion_sql.TARGETS_WITHOUT_LISTINGS,
    deletion.delete_only_clients: deletion_sql.TARGETS_WITHOUT_CLIENTS,
    deletion.delete_all_for_country: deletion_sql.TARGETS_WITHOUT_COUNTRY,
    deletion.delete_chosen_segments: deletion_sql.CATALOG_WITHOUT_SEGMENTS,
    deletion.offboard_clients: deletion_sql.OFFBOARDING_ACCOUNTS,
    deletion.search_delete_listings: deletion_sql.LISTING_TOMBSTONES,
    deletion.search_delete_clients: deletion_sql.CLIENT_TOMBSTONES,
    deletion.search_delete_country: deletion_sql.COUNTRY_TOMBSTONES,
    deletion.purge_search_country: deletion_sql.SEARCH_WITHOUT_COUNTRY,
    deletion.truncate_search_table: deletion_sql.EMPTIED_SEARCH,
    commands.catalog_job_entry: commands_sql.CATALOG_JOB_OUTCOMES,
    commands.search_job_entry: commands_sql.SEARCH_JOB_OUTCOMES,
    listings.latest_per_segment: listings_sql.CURRENT_ROWS,
    listings.listing_base_fields: listings_sql.BASE_FIELDS,
    listings.assemble_listing_segments: listings_sql.ASSEMBLED_LISTINGS,
    listings.extract_attributes: listings_sql.TYPED_ATTRIBUTES,
    listings.extract_price: listings_sql.TYPED_PRICES,
    listings.extract_metadata: listings_sql.TYPED_METADATA,
    listings.extract_state: listings_sql.STATES_AND_STAGES,
    listings.normalize_street: listings_sql.STREETS,
    listings.amenity_census: listings_sql.AMENITY_COUNTS,
    listings.resolve_run_scopes: listings_sql.SCOPE_LISTINGS,
    listings.listings_of_clients: listings_sql.LISTINGS_OF_CLIENTS,
    listings.read_listings_by_id: listings_sql.ROWS_OF_LISTINGS,
    listings.read_references_by_key: listings_sql.REFERENCES_BY_KEY,
    payloads.state_shape_census: payloads_sql.STATE_CENSUS,
    layouts.align_target_keys: layouts_sql.ALIGNED_KEYS,
    layouts.key_null_check: layouts_sql.KEY_CHECKS,
    layouts.union_source_layouts: layouts_sql.BOTH_LAYOUTS,
    layouts.unwrap_number_wrappers: layouts_sql.UNWRAPPED_NUMBERS,
    layouts.rebuild_allowed_fields: layouts_sql.REBUILT_PAYLOADS,
    layouts.drop_all_null_columns: layouts_sql.COLUMN_FILL,
    layouts.drop_all_null_fields: layouts_sql.FIELD_FILL,
    validation.validate_catalog_report: validation_sql.PAIR_COUNTS,
    validation.validate_catalog_scope: validation_sql.PAIR_COUNTS_OF_LISTINGS,
    validation.missing_pairs_sample: validation_sql.FIRST_MISSING_KEYS,
    validation.state_mapping_counts: validation_sql.STATE_COUNTS,
    validation.state_mapping_mismatches: validation_sql.STATE_MISMATCHES,
    validation.catalog_shape_checks: validation_sql.SHAPE_COUNTS,
    validation.newer_catalog_rows: validation_sql.NEWER_CATALOG_ROWS,
    validation.metadata_hash_drift: validation_sql.HASH_DRIFT,
    validation.reference_integrity: validation_sql.REFERENCE_PROBLEMS,
    validation.orphan_target_rows: validation_sql.ORPHAN_ROWS,
    validation.validate_search_report: validation_sql.SEARCH_SUMMARY,
    validation.validate_search_scope: validation_sql.SEARCH_SUMMARY_OF_CLIENTS,
    validation.search_presence_report: validation_sql.SEARCH_PRESENCE,
    validation.compare_media_fields: validation_sql.MEDIA_COMPARISON,
    validation.compare_catalog_fields: validation_sql.CATALOG_COMPARISON,
    validation.mismatch_breakdown: validation_sql.MISMATCHES_BY_FIELD,
    validation.approx_missing_keys: validation_sql.MISSING_KEYS,
    validation.media_size_model: validation_sql.PREDICTED_MEDIA_SIZES,
    streams.stream_catalog_sync: streams_sql.SYNCED_CATALOG,
    streams.stream_search_documents: streams_sql.SYNCED_SEARCH_FIELDS,
    streams.stream_search_tombstones: streams_sql.OPEN_TOMBSTONES,
    streams.stream_stale_documents: streams_sql.STALE_DOCUMENTS,
    streams.stream_change_rates: streams_sql.CHANGE_RATES,
}

# Queries with a brute-force implementation of the same name, mapped to their free-form JSON column.
BRUTE_FORCE_QUERIES = {
    transfer.migrate_attributes: "data",
    transfer.migrate_export_country: None,
    payloads.unwrap_payloads: "payload",
    payloads.prune_payload_deep: "data",
    payloads.prune_payload_top_level: "data",
    payloads.coerce_for_write: None,
    payloads.payload_union_schema: None,
    layouts.stringify_complex_columns: None,
    layouts.ingest_export_lines: "data",
    layouts.decode_typed_items: None,
    layouts.export_catalog_items: None,
}


def _check_segment_estimates(rows, data_dir):
    _, exact_rows = run_duckdb_query(validation_sql.EXACT_SEGMENT_COUNTS, data_dir)
    estimates = {(row["side"], row["segment"]): row for row in rows}
    assert len(rows) == len(exact_rows) == 12
    for exact in exact_rows:
        estimate = estimates[exact["side"], exact["segment"]]
        assert estimate["row_count"] == exact["row_count"]
        for metric in ("listings", "clients"):
            tolerance = max(2, 0.05 * exact[metric]) if exact[metric] else 0
            assert abs(estimate[metric] - exact[metric]) <= tolerance


def _check_size_quantiles(rows, data_dir):
    sizes_by_sk = defaultdict(list)
    for document in brute_force.table(data_dir, "search_documents"):
        if document["data"] is not None:
            sizes_by_sk[document["sk"]].append(len(document["data"].encode()))
    expected_keys = sorted(
        (sk, percentile) for sk in sizes_by_sk for percentile in (50, 90, 95, 99)
    )
    assert sorted((row["sk"], row["percentile"]) for row in rows) == expected_keys
    for row in rows:
        sizes, estimate = sizes_by_sk[row["sk"]], row["size_bytes"]
        assert row["documents"] == len(sizes) and estimate in sizes
        assert 100 * sum(s <= estimate for s in sizes) >= (
            row["percentile"] - 0.5
        ) * len(sizes)
        assert 100 * sum(s < estimate for s in sizes) <= (
            row["percentile"] + 0.5
        ) * len(sizes)


APPROXIMATE_CHECKS = {
    validation.approx_segment_counts: _check_segment_estimates,
    validation.approx_document_size_quantiles: _check_size_quantiles,
}

QUERIES = [*SQL_REFERENCES, *BRUTE_FORCE_QUERIES, *APPROXIMATE_CHECKS]


def check(query, spark, data_dir):
    """Run a query and assert that it returns the expected result."""
    result_df = query(spark, data_dir)
    rows = collect_rows(result_df)
    if query in SQL_REFERENCES:
        columns, expected = run_duckdb_query(SQL_REFERENCES[query], data_dir)
        assert result_df.columns == columns
        assert_same_rows(rows, expected)
    elif query in BRUTE_FORCE_QUERIES:
        parsed = (
            parse_json_column(rows, BRUTE_FORCE_QUERIES[query])
            if BRUTE_FORCE_QUERIES[query]
            else rows
        )
        assert_same_rows(parsed, getattr(brute_force, query.__name__)(data_dir))
    else:
        APPROXIMATE_CHECKS[query](rows, data_dir)
