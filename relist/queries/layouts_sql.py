"""DuckDB SQL for the expected results of the layout queries."""

from relist.queries.common_sql import (
    EXPORTED_ITEMS,
    CATALOG_SEGMENTS_SQL,
    WITH_SOURCE,
    typed_string_sql,
)

ALIGNED_KEYS = f"""{WITH_SOURCE}, keys AS (
    SELECT DISTINCT 'SA#' || listing_id AS id, sk FROM legacy_segments WHERE sk IN {CATALOG_SEGMENTS_SQL}
)
SELECT 'native' AS layout, 'catalog_id' AS hash_name, id AS hash_value,
    'segment' AS range_name, sk AS range_value FROM keys
UNION ALL SELECT 'generic', 'PK', id, 'SK', sk FROM keys
UNION ALL SELECT 'mixed', 'PK', id, 'segment', sk FROM keys
UNION ALL SELECT 'custom', 'id', id, 'kind', sk FROM keys
UNION ALL SELECT 'single', 'id', id, NULL, NULL FROM keys
UNION ALL SELECT 'lookup', 'ref', 'AE#' || pk, 'holder', sk FROM source_references
UNION ALL SELECT 'lookup_bare', 'ref', 'AE#' || pk, 'holder', 'SK#NONE' FROM source_references"""


def _key_check_sql(
    write_name: str, column: str, relation: str, key_expr: str | None = None
) -> str:
    return f"""SELECT '{write_name}' AS write_name, '{column}' AS key_column, count(*) AS total_rows,
    true AS present, count(*) - count({key_expr or column}) AS null_rows, null_rows = 0 AS passed
FROM {relation}"""


KEY_CHECKS = " UNION ALL ".join(
    [
        _key_check_sql("references", "pk", "client_references"),
        _key_check_sql("references", "sk", "client_references"),
        _key_check_sql("references_by_listing", "listing_id", "client_references"),
        _key_check_sql("references_by_listing", "client_id", "client_references"),
        _key_check_sql("target_references", "catalog_id", "catalog_references"),
        _key_check_sql("legacy", "listing_id", "legacy_segments"),
        "SELECT 'legacy', 'segment', count(*), false, NULL, false FROM legacy_segments",
        _key_check_sql(
            "export",
            "listing_id",
            EXPORTED_ITEMS,
            typed_string_sql("(item -> 'listing_id')"),
        ),
        _key_check_sql(
            "export", "segment", EXPORTED_ITEMS, typed_string_sql("(item -> 'segment')")
        ),
    ]
)

BOTH_LAYOUTS = f"""
SELECT 'AE' AS country, listing_id, segment, version, client_id, location_id, created_at,
    updated_at, description['en'] AS description_en
FROM (SELECT DISTINCT * FROM listing_segments WHERE segment IN {CATALOG_SEGMENTS_SQL})
UNION ALL
SELECT 'SA', listing_id, sk, NULL, client_id, NULL, created_at, updated_at, description.en
FROM (SELECT DISTINCT * FROM legacy_segments WHERE sk IN {CATALOG_SEGMENTS_SQL})"""

_TYPED_ATTRIBUTES = """(
    SELECT DISTINCT *, data.struct AS fields
    FROM legacy_segments WHERE sk = 'SEGMENT#ATTRIBUTES')"""

UNWRAPPED_NUMBERS = f"""
SELECT listing_id, fields.plot_size.long AS plot_size,
    CASE WHEN fields.street IS NOT NULL THEN
        struct_pack(direction := fields.street.direction, width := fields.street.width.int)
    END AS street,
    coalesce(fields.size.double, fields.size.long) AS size,
    coalesce(fields.size.long, TRY_CAST(trunc(fields.size.double) AS BIGINT)) AS whole_size
FROM {_TYPED_ATTRIBUTES}"""

REBUILT_PAYLOADS = f"""
SELECT listing_id, struct_pack(category, bedrooms, bathrooms := fields.bathrooms,
    developer := fields.developer, has_garden := fields.has_garden, title := fields.title) AS data
FROM {_TYPED_ATTRIBUTES}"""

COLUMN_FILL = f"""
WITH flags AS (
    SELECT segment AS of_segment,
        rank() OVER (PARTITION BY l.segment ORDER BY l.listing_id, l.version) = 1 AS is_first,
        COLUMNS(*) IS NOT NULL
    FROM listing_segments l WHERE l.segment IN {CATALOG_SEGMENTS_SQL}
), cells AS (
    SELECT *, column_name IN ('listing_id', 'segment')
        OR column_name = 'data'
           AND of_segment IN ('SEGMENT#AMENITIES', 'SEGMENT#ATTRIBUTES', 'SEGMENT#PRICE')
        OR of_segment = 'SEGMENT#METADATA' AND column_name IN (
            'created_by_id', 'updated_by_id', 'assigned_to_id', 'broker_id', 'client_id',
            'location_id', 'reference', 'web_id', 'web_ids', 'listing_advertisement_number',
            'first_published_at', 'published_at', 'version', 'hashes') AS required
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (of_segment, is_first))
          INTO NAME column_name VALUE filled)
)
SELECT of_segment AS segment, column_name, count(*) FILTER (filled) AS filled_rows,
    bool_or(required OR filled) AS kept,
    bool_or(required OR filled AND is_first) AS kept_by_first_row
FROM cells GROUP BY ALL"""

FIELD_FILL = """
WITH flags AS (
    SELECT sk, COLUMNS(* EXCLUDE (sk)) IS NOT NULL
    FROM (SELECT sk, unnest(data.struct) FROM legacy_segments)
)
SELECT sk, field_name, count(*) FILTER (filled) AS filled_rows, bool_or(filled) AS kept,
    bool_or(bool_or(filled)) OVER (PARTITION BY sk) AS struct_kept
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (sk)) INTO NAME field_name VALUE filled)
GROUP BY sk, field_name"""
