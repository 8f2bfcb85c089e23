"""Migration queries for the catalog and lookup tables. Results are read back after the write."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from relist.functions.payloads import BIGINT, DOUBLE, TEXT, read_payload
from relist.model import (
    AMENITIES,
    ATTRIBUTES,
    CATALOG_SEGMENTS,
    DESCRIPTION,
    METADATA,
    PRICE,
    REFERENCES_STEP,
    STATE,
    Country,
    segment_name,
)
from relist.operators.keys import KeyLayout, listed, union_by_name
from relist.operators.progress import find_log_gaps
from relist.operators.scopes import Scope
from relist.plans import deletion, ingestion, transfer
from relist.plans.run import Outcome, Result
from relist.queries import rehearsal
from relist.sources.folders import new_folder
from relist.sources.keyed_table import Change
from relist.tables import CATALOG, CHANGES, EXPORT_LINES, LOOKUP, PROGRESS_LOG


def _get_target_rows(result: Result) -> DataFrame:
    """Return all rows of both target tables with the action the migration applied to each."""
    segments_df = result.changes[CATALOG.name].table_with_actions()
    references_df = result.changes[LOOKUP.name].table_with_actions()
    return union_by_name(
        [
            CATALOG.labelled(
                segments_df, "action", "created_at", "updated_at", "state_type"
            ),
            LOOKUP.labelled(references_df, "action", "created_at"),
        ]
    )


def _get_upserted_keys(result: Result) -> DataFrame:
    """Return the keys upserted into both target tables, flagging those that already existed."""
    segments_df = result.changes[CATALOG.name].with_replaced()
    references_df = result.changes[LOOKUP.name].with_replaced()
    return union_by_name(
        [
            CATALOG.labelled(segments_df, "catalog_id", "updated_at", "replaced"),
            LOOKUP.labelled(references_df, "catalog_id", "replaced"),
        ]
    )


def _migrate_segment(spark: SparkSession, data_dir: str, segment: str) -> Change:
    run = rehearsal.new_run(spark, data_dir)
    return transfer.migrate(run, steps=[segment_name(segment)]).changes[CATALOG.name]


def migrate_country(
    spark: SparkSession, data_dir: str, country: str = " ae "
) -> DataFrame:
    """Migrate a country and return both targets, marking rows as inserted, replaced or kept."""
    run = rehearsal.new_run(spark, data_dir, Country.parse(country))
    return _get_target_rows(transfer.migrate(run))


def clean_and_migrate_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete a country's rows from earlier runs, migrate it and return both targets."""
    return _get_target_rows(
        transfer.migrate(rehearsal.new_run(spark, data_dir), clean_first=True)
    )


def migrate_into_key_layout(
    spark: SparkSession,
    data_dir: str,
    catalog_key: KeyLayout = KeyLayout("PK", "SK"),
    lookup_key: KeyLayout = KeyLayout("ref", "holder"),
    withdrawn: str = "withdrawn",
) -> DataFrame:
    """Migrate with custom key columns, delete withdrawn listings and return the remaining rows."""
    run = rehearsal.new_run(spark, data_dir)
    run = replace(run, catalog_key=catalog_key, lookup_key=lookup_key)
    changes = transfer.migrate(run).changes
    deletion.delete_listings(
        run, Scope(rehearsal.listing_ids(spark, data_dir, withdrawn))
    )

    def get_remaining_rows(change: Change, state_type_expr: str) -> DataFrame:
        hash_key_col, range_key_col = change.table.key
        return change.table_with_actions().selectExpr(
            f"'{change.table.spec.name}' AS target",
            f"'{hash_key_col}' AS hash_name",
            f"'{range_key_col}' AS range_name",
            f"{hash_key_col} AS hash_key",
            f"{range_key_col} AS range_key",
            "catalog_id",
            "created_at",
            f"string({state_type_expr}) AS state_type",
            "action",
        )

    catalog_change = changes[CATALOG.name]
    lookup_change = changes[LOOKUP.name]
    return union_by_name(
        [
            get_remaining_rows(catalog_change, "state_type"),
            get_remaining_rows(lookup_change, "NULL"),
        ]
    )


def migrate_listing_scope(
    spark: SparkSession, data_dir: str, scope: str = "pilot"
) -> DataFrame:
    """Migrate only the listings in the named scope and return the upserted keys."""
    listing_scope = Scope(listing_ids=rehearsal.listing_ids(spark, data_dir, scope))
    return _get_upserted_keys(
        transfer.migrate(rehearsal.new_run(spark, data_dir), listing_scope)
    )


def migrate_client_scope(
    spark: SparkSession, data_dir: str, scope: str = "agencies"
) -> DataFrame:
    """Migrate listings currently owned by in-scope clients; return upserted keys with owner IDs."""
    run = rehearsal.new_run(spark, data_dir)
    result = transfer.migrate(
        run, Scope(client_ids=rehearsal.client_ids(spark, data_dir, scope))
    )
    string_cols = ("target", "hash_key", "range_key", "owner_id", "updated_at")
    if result.outcome is Outcome.STOPPED:
        return spark.range(0).selectExpr(
            *(f"'' AS {name}" for name in string_cols), "false AS replaced"
        )
    owners_df = result.details.select(run.country.prefixed("listing_id"), "client_id")
    keys_with_owner_df = _get_upserted_keys(result).join(
        owners_df.toDF("catalog_id", "owner_id"), "catalog_id"
    )
    return keys_with_owner_df.selectExpr(*string_cols, "replaced")


def progress_log_gaps(
    spark: SparkSession, data_dir: str, scope: str = "pilot"
) -> DataFrame:
    """Return the (step, listing) pairs an interrupted run left unfinished or ran unexpectedly."""
    progress_log_df = rehearsal.read(spark, data_dir, PROGRESS_LOG)
    return find_log_gaps(progress_log_df, rehearsal.listing_ids(spark, data_dir, scope))


def resume_stopped_run(
    spark: SparkSession, data_dir: str, scope: str = "pilot"
) -> DataFrame:
    """Resume an interrupted run from its progress log and return the upserted keys."""
    run = rehearsal.new_run(spark, data_dir)
    planned_scope = Scope(listing_ids=rehearsal.listing_ids(spark, data_dir, scope))
    unfinished_scope = transfer.get_unfinished_scope(
        run, planned_scope, rehearsal.read(spark, data_dir, PROGRESS_LOG)
    )
    return _get_upserted_keys(transfer.migrate(run, unfinished_scope))


def migrate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate client reference rows to the shared lookup table with country-prefixed keys."""
    result = transfer.migrate(
        rehearsal.new_run(spark, data_dir), steps=[REFERENCES_STEP]
    )
    return result.changes[LOOKUP.name].with_replaced()


def migrate_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap and migrate the amenity lists. Empty or invalid lists become null."""
    return _migrate_segment(spark, data_dir, AMENITIES).rows.selectExpr(
        *CATALOG.key,
        "version",
        "created_at",
        "updated_at",
        "from_json(data, 'array<string>') AS amenities",
    )


def migrate_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the cleaned attributes and return them with selected payload fields extracted."""
    payload_schema = {
        "size": DOUBLE,
        "street.width": BIGINT,
        "street.direction": TEXT,
        "title.en": TEXT,
    }
    migrated_df = _migrate_segment(spark, data_dir, ATTRIBUTES).rows
    return migrated_df.withColumn(
        "shown", read_payload("data", payload_schema)
    ).selectExpr(
        *CATALOG.key,
        "bathrooms",
        "bedrooms",
        "category",
        "type",
        "created_at",
        "updated_at",
        "data",
        "coalesce(sort_array(json_object_keys(data)), array()) AS members",
        "shown.*",
    )


def migrate_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the descriptions verbatim, dropping their unused payload."""
    return _migrate_segment(spark, data_dir, DESCRIPTION).rows.selectExpr(
        *CATALOG.key,
        "version",
        "created_at",
        "updated_at",
        "sort_array(map_keys(description)) AS languages",
        "description['en'] AS description_en",
        "description['ar'] AS description_ar",
    )


def migrate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the price rows with their payloads unchanged."""
    migrated_df = _migrate_segment(spark, data_dir, PRICE).with_replaced()
    return migrated_df.selectExpr(
        *CATALOG.key,
        "created_at",
        "updated_at",
        "price_type",
        "type",
        "data",
        "replaced",
    )


def migrate_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the metadata, filling in missing `published_at` values and dropping noisy hashes."""
    return _migrate_segment(spark, data_dir, METADATA).rows.selectExpr(
        *CATALOG.key,
        "version",
        "client_id",
        "location_id",
        "created_by_id",
        "updated_by_id",
        "assigned_to_id",
        "broker_id",
        "reference",
        "listing_advertisement_number",
        "web_id",
        "web_ids",
        "first_published_at",
        "published_at",
        "created_at",
        "updated_at",
        "sort_array(map_entries(hashes)) AS hashes",
    )


def migrate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the states, mapping them to catalog values regardless of their source format."""
    return _migrate_segment(spark, data_dir, STATE).rows.selectExpr(
        *CATALOG.key,
        "version",
        "created_at",
        "updated_at",
        "state_type",
        "from_json(data, 'reasons array<struct<ar:string,en:string>>').reasons AS reasons",
    )


def migrate_legacy_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a typed source and return the shared payload fields that each segment retains."""
    steps = [segment_name(segment) for segment in CATALOG_SEGMENTS]
    result = transfer.migrate(rehearsal.new_typed_run(spark, data_dir), steps=steps)
    field_names_expr = "coalesce(sort_array(json_object_keys(data)), array())"
    return result.changes[CATALOG.name].rows.selectExpr(
        *CATALOG.key,
        "updated_at",
        f"if(segment IN {ATTRIBUTES, PRICE}, {field_names_expr}, NULL) AS kept_fields",
        f"if(segment = '{AMENITIES}', from_json(data, 'array<string>'), NULL) AS amenities",
        f"if(segment = '{STATE}', state_type, NULL) AS state_type",
        f"if(segment = '{METADATA}', sort_array(map_keys(hashes)), NULL) AS hash_keys",
    )


def migrate_export_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a country from raw export lines, reporting the line ID selected for each key."""
    result = ingestion.migrate_export(
        rehearsal.new_run(spark, data_dir, rehearsal.EXPORT_COUNTRY),
        rehearsal.read(spark, data_dir, EXPORT_LINES),
        new_folder(spark, "lines"),
    )
    migrated_df = result.changes[CATALOG.name].rows.drop("client_id")
    return migrated_df.join(
        result.details.selectExpr("line_id", "client_id"), "line_id"
    ).selectExpr(*CATALOG.key, "line_id", "updated_at", "client_id", "state_type")


def migrate_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a country and return source-to-catalog reconciliation counts per segment."""
    result = transfer.migrate_and_validate(rehearsal.new_run(spark, data_dir))
    count_cols = ("expected_pairs", "target_rows", "missing_pairs", "extra_pairs")
    if result.report is None:
        null_count_exprs = (
            f"cast(NULL AS bigint) AS {name}"
            for name in (*count_cols, "state_mismatches")
        )
        return listed(spark, "segment", CATALOG_SEGMENTS).selectExpr(
            "*", *null_count_exprs
        )
    mismatches_expr = (
        f"if(segment = '{STATE}', {result.counts['state_mismatches']:d}L, NULL)"
    )
    segment_counts_df = result.details.filter("segment <> 'TOTAL'")
    return segment_counts_df.selectExpr(
        "segment", *count_cols, f"{mismatches_expr} AS state_mismatches"
    )


def upsert_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the catalog as one batch and return the resulting table."""
    changes_df = rehearsal.read(spark, data_dir, CHANGES)
    result = transfer.put_changes(rehearsal.new_run(spark, data_dir), changes_df)
    merged_df = result.changes[CATALOG.name].table_with_actions()
    output_cols = ("data", "created_at", "updated_at", "client_id", "action")
    return merged_df.selectExpr(*CATALOG.key, *output_cols)
