"""Reconciliation checks for the catalog and the lookup table against their source.

Each check is scoped to the listings of the given `History`, on both source and target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.functions.payloads import TEXT, read_payload
from relist.functions.states import StateMap, with_payload_state
from relist.functions.times import row_timestamp
from relist.functions.values import VOLATILE_HASH_KEYS, stable_hashes
from relist.model import (
    AMENITIES,
    ATTRIBUTES,
    CATALOG_SEGMENTS,
    DESCRIPTION,
    METADATA,
    PRICE,
    STATE,
    Country,
)
from relist.operators.history import (
    SEGMENT_KEY,
    History,
    segment_data_sql,
    filter_segments,
    segment_column_name,
)
from relist.operators.keys import listed, anti_join_ids, union_by_name
from relist.operators.reshape import build_lookup_rows, source_references

# Expectations for each segment's catalog rows: (segment, check name, SQL condition).
SHAPE_CHECKS = (
    *((segment, "rows", "true") for segment in CATALOG_SEGMENTS),
    *(
        (segment, "data_present", "data IS NOT NULL")
        for segment in (AMENITIES, ATTRIBUTES, PRICE)
    ),
    (ATTRIBUTES, "type_present", "type IS NOT NULL"),
    (PRICE, "price_type_present", "price_type IS NOT NULL"),
    (DESCRIPTION, "description_present", "description IS NOT NULL"),
    (METADATA, "hashes_present", "hashes IS NOT NULL"),
    (
        METADATA,
        "excluded_keys_present",
        " OR ".join(
            f"hashes['{hash_key}'] IS NOT NULL" for hash_key in VOLATILE_HASH_KEYS
        ),
    ),
    (STATE, "state_type_present", "state_type IS NOT NULL"),
    (STATE, "state_type_equals_data_type", "lower(state_type) = lower(members.type)"),
)

# SQL aggregates for `shape_check_counts`, evaluated on the output of `with_state_fields`.
SHAPE_AGGREGATES = {
    f"{segment_column_name(segment)}_{name}": f"count_if(segment = '{segment}' AND ({condition}))"
    for segment, name, condition in SHAPE_CHECKS
}

_SEGMENT_COUNTS = {
    "source_rows": "sum(if(segment = '{}', source_rows, NULL))",
    "target_rows": "count(if(segment = '{}', held, NULL))",
    "expected_pairs": "count(if(segment = '{}', source_rows, NULL))",
    "present_pairs": "count(if(segment = '{}' AND held, source_rows, NULL))",
}

# SQL aggregates for `segment_counts`, evaluated on the output of `reconcile_keys`.
RECONCILIATION_AGGREGATES = {
    f"{segment_column_name(segment)}_{name}": aggregate.format(segment)
    for segment in CATALOG_SEGMENTS
    for name, aggregate in _SEGMENT_COUNTS.items()
}


def get_country_rows(catalog: DataFrame, country: Country) -> DataFrame:
    """Return a country's catalog rows, with listing_id derived from catalog_id."""
    rows = catalog.filter(country.has_catalog_id())
    return rows.withColumn("listing_id", country.unprefixed("catalog_id"))


def reconcile_keys(history: History, target: DataFrame) -> DataFrame:
    """Full outer join the source and target keys.

    `source_rows` is null for keys missing from the source, and `held` is null for keys missing
    from the target. `target` is the output of `get_country_rows`.
    """
    target_keys = filter_segments(target, CATALOG_SEGMENTS).selectExpr(
        *SEGMENT_KEY, "true AS held"
    )
    return history.keys(CATALOG_SEGMENTS).join(
        history.restrict(target_keys), SEGMENT_KEY, "full"
    )


def segment_counts(metrics: DataFrame) -> DataFrame:
    """Unpivot `RECONCILIATION_AGGREGATES` into row and key counts per segment, plus a 'TOTAL'."""

    def count_sql(name: str) -> str:
        terms = (
            f"if(segment IN ('{segment}', 'TOTAL'), coalesce({segment_column_name(segment)}_{name}, 0), 0)"
            for segment in CATALOG_SEGMENTS
        )
        return f"{' + '.join(terms)} AS {name}"

    segments = listed(metrics.sparkSession, "segment", [*CATALOG_SEGMENTS, "TOTAL"])
    counts = metrics.lateralJoin(segments).selectExpr(
        "segment", *map(count_sql, _SEGMENT_COUNTS)
    )
    return counts.selectExpr(
        "*",
        "expected_pairs - present_pairs AS missing_pairs",
        "target_rows - present_pairs AS extra_pairs",
    )


def find_missing_keys(
    history: History, target: DataFrame, country: Country
) -> DataFrame:
    """Return the catalog_id and segment of every source key missing from `target`."""
    target_rows = filter_segments(target, CATALOG_SEGMENTS)
    missing = history.keys(CATALOG_SEGMENTS).join(target_rows, SEGMENT_KEY, "left_anti")
    return missing.select(country.prefixed("listing_id").alias("catalog_id"), "segment")


def get_first_keys(keys: DataFrame, limit: int, total: int | None = None) -> DataFrame:
    """Return the first `limit` catalog keys in sort order, with `position` and the total count.

    If `total` is not provided, the keys are scanned a second time to count them.
    """
    total_count = (
        keys.selectExpr("count(*)").scalar()
        if total is None
        else F.lit(total).cast("bigint")
    )
    first_keys = keys.orderBy("catalog_id", "segment").limit(limit)
    sorted_keys = first_keys.selectExpr(
        "sort_array(collect_list(struct(catalog_id, segment))) AS keys"
    )
    return (
        sorted_keys.selectExpr("posexplode(keys) AS (place, key)")
        .selectExpr("key.*", "place + 1 AS position")
        .withColumn("missing_total", total_count)
    )


def source_states(history: History, state_map: StateMap) -> DataFrame:
    """Return each listing_id with the lowercased and mapped state of its current STATE payload.

    The state_type column is deliberately ignored so that checks detect a missing payload.
    """
    rows = with_payload_state(history.current_of(STATE, "data"))
    state_columns = {
        "source_state": F.lower("payload_state"),
        "mapped_state": state_map.mapped("payload_state"),
    }
    return rows.withColumns(state_columns).selectExpr("listing_id", *state_columns)


def target_states(history: History, target: DataFrame) -> DataFrame:
    """Return each listing_id with the state_type of its STATE row in `target`, as target_state."""
    rows = history.restrict(filter_segments(target, [STATE]))
    return rows.selectExpr("listing_id", "state_type AS target_state")


def state_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count rows per state in the outputs of `source_states` and `target_states`."""
    sides = [
        source.selectExpr(
            "coalesce(mapped_state, '(none)') AS state", "true AS in_source"
        ),
        target.selectExpr(
            "coalesce(lower(target_state), '(none)') AS state", "false AS in_source"
        ),
    ]
    return (
        union_by_name(sides)
        .groupBy("state")
        .agg(
            F.expr("count_if(in_source) AS source_count"),
            F.expr("count_if(NOT in_source) AS destination_count"),
        )
    )


def compare_states(source: DataFrame, target: DataFrame) -> DataFrame:
    """Left join `source_states` to `target_states` and flag whether the states match.

    States match only if both are non-null and equal, ignoring case.
    """
    joined = source.join(target.selectExpr("*", "true AS held"), "listing_id", "left")
    return joined.selectExpr(
        *source.columns,
        "target_state",
        "held IS NOT NULL AS target_present",
        "(lower(mapped_state) = lower(target_state)) IS TRUE AS matches",
    )


def state_mismatches(comparison: DataFrame) -> DataFrame:
    """Return the mismatched rows from the output of `compare_states`."""
    return comparison.filter("NOT matches").drop("matches")


def with_state_fields(target: DataFrame) -> DataFrame:
    """Add a `members` column with the STATE payload fields required by `SHAPE_CHECKS`."""
    return target.withColumn(
        "members", read_payload(segment_data_sql(STATE), {"type": TEXT})
    )


def shape_check_counts(metrics: DataFrame) -> DataFrame:
    """Unpivot `SHAPE_AGGREGATES` into one (segment, check_name, row_count) row per check."""
    check_structs = ", ".join(
        f"""struct('{segment}' AS segment, '{name}' AS check_name,
                   {segment_column_name(segment)}_{name} AS row_count)"""
        for segment, name, _ in SHAPE_CHECKS
    )
    return metrics.selectExpr(f"inline(array({check_structs}))")


def find_newer_target_rows(history: History, target: DataFrame) -> DataFrame:
    """Return catalog rows that are newer than the source, which a transfer would still overwrite.

    A row is reported only if both timestamps are non-null.
    """
    source = history.current(["row_time"], CATALOG_SEGMENTS)
    target_rows = filter_segments(target, CATALOG_SEGMENTS).withColumn(
        "catalog_time", row_timestamp()
    )
    newer = source.join(target_rows, SEGMENT_KEY).filter("catalog_time > row_time")
    return newer.selectExpr(
        "catalog_id", "segment", "row_time AS source_time", "catalog_time"
    )


def find_hash_mismatches(history: History, target: DataFrame) -> DataFrame:
    """Return the hash keys whose stored hashes differ, detecting drift without reading payloads."""

    def select_hashes(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(
            "listing_id", stable_hashes("coalesce(hashes, map())").alias(alias)
        )

    joined = select_hashes(history.current_of(METADATA, "hashes"), "source").join(
        select_hashes(filter_segments(target, [METADATA]), "target"), "listing_id"
    )
    hash_pairs_sql = """map_zip_with(source, target,
        (topic, ours, theirs) -> struct(ours AS source_hash, theirs AS target_hash))"""
    return (
        joined.selectExpr(
            "listing_id", f"explode({hash_pairs_sql}) AS (hash_key, pair)"
        )
        .selectExpr("listing_id", "hash_key", "pair.*")
        .filter("source_hash IS DISTINCT FROM target_hash")
        .selectExpr(
            "*",
            """CASE WHEN target_hash IS NULL THEN 'only_source'
                    WHEN source_hash IS NULL THEN 'only_target' ELSE 'changed' END AS drift""",
        )
    )


def find_reference_errors(
    references: DataFrame, lookup: DataFrame, catalog: DataFrame, country: Country
) -> DataFrame:
    """Return invalid lookup keys, labeled 'missing', 'extra', 'wrong_listing' or 'dangling'."""
    expected = build_lookup_rows(source_references(references), country).selectExpr(
        "pk", "sk", "catalog_id AS expected_catalog_id", "true AS expected"
    )
    actual = lookup.filter(country.has_reference()).selectExpr(
        "pk", "sk", "catalog_id AS actual_catalog_id", "true AS held"
    )
    candidates = expected.join(actual, ["pk", "sk"], "full").selectExpr(
        "pk",
        "sk",
        "expected_catalog_id",
        "actual_catalog_id",
        """CASE WHEN held IS NULL THEN 'missing'
                WHEN expected IS NULL THEN 'extra'
                WHEN expected_catalog_id IS DISTINCT FROM actual_catalog_id THEN 'wrong_listing'
                ELSE 'dangling' END AS problem""",
    )
    # A reference that matches on both sides is dangling only if its listing is not in the catalog.
    join_key_sql = "if(problem = 'dangling', actual_catalog_id, NULL)"
    catalog_ids = catalog.filter(country.has_catalog_id()).select("catalog_id")
    return anti_join_ids(candidates, join_key_sql, catalog_ids, salt="pk")
