"""DuckDB SQL for the expected results of the deletion queries."""

from relist.queries.common_sql import (
    PUBLISHED_AT,
    WITH_SOURCE,
    ids,
    null_safe_in,
    client_listing_ids_sql,
)


def _remaining_rows_sql(
    segment_delete_predicate: str, reference_delete_predicate: str
) -> str:
    return f"""{WITH_SOURCE}
SELECT 'catalog_segments' AS target, catalog_id AS hash_key, segment AS range_key, created_at
FROM catalog_segments WHERE NOT ({segment_delete_predicate})
UNION ALL
SELECT 'catalog_references', pk, sk, created_at
FROM catalog_references WHERE NOT ({reference_delete_predicate})"""


TARGETS_WITHOUT_LISTINGS = _remaining_rows_sql(
    null_safe_in("catalog_id", ids("withdrawn", "listing", "AE#")),
    "pk ^@ 'AE#REFERENCE#' AND "
    + null_safe_in("catalog_id", ids("withdrawn", "listing", "AE#")),
)

TARGETS_WITHOUT_CLIENTS = _remaining_rows_sql(
    null_safe_in("catalog_id", client_listing_ids_sql("offboarded", "AE#")),
    "pk ^@ 'AE#REFERENCE#' AND "
    + null_safe_in("client_id", ids("offboarded", "client")),
)

TARGETS_WITHOUT_COUNTRY = _remaining_rows_sql(
    "catalog_id ^@ 'SA#'", "pk ^@ 'SA#REFERENCE#'"
)

CATALOG_WITHOUT_SEGMENTS = f"""
SELECT catalog_id, segment, version, updated_at FROM catalog_segments
WHERE segment NOT IN ('SEGMENT#PRICE', 'SEGMENT#AMENITIES')
   OR catalog_id NOT IN {ids("pilot", "listing", "AE#")}"""

OFFBOARDING_ACCOUNTS = f"""{WITH_SOURCE}
SELECT id AS client_id,
    (SELECT count(*) FROM owners o WHERE o.client_id = id) AS listings,
    (SELECT count(*) FROM owners o JOIN catalog_segments ON catalog_id = 'AE#' || listing_id
     WHERE o.client_id = id) AS catalog_rows,
    (SELECT count(*) FROM catalog_references r
     WHERE pk ^@ 'AE#REFERENCE#' AND r.client_id = id) AS reference_rows,
    (SELECT count(*) FROM owners o JOIN search_documents ON pk = listing_id
     WHERE o.client_id = id AND sk = 'SEGMENT#catalog') AS documents_removed,
    (SELECT count(*) FROM owners o JOIN search_documents ON pk = listing_id
     WHERE o.client_id = id AND sk <> 'SEGMENT#catalog') AS documents_left
FROM {ids("offboarded", "client")}"""


def _tombstones(country: str, document_column_sql: str, listing_ids_sql: str) -> str:
    return f"""{WITH_SOURCE}
SELECT id AS pk, 'SEGMENT#catalog' AS sk, '{country}' AS country, '{{}}' AS data,
    'listing.updated' AS status, {PUBLISHED_AT}, {document_column_sql},
    (SELECT count(*) FROM search_documents other
     WHERE other.pk = id AND other.sk <> 'SEGMENT#catalog') AS rows_left
FROM {listing_ids_sql} LEFT JOIN search_documents d ON d.pk = id AND d.sk = 'SEGMENT#catalog'"""


LISTING_TOMBSTONES = _tombstones(
    "ae", "d.pk IS NOT NULL AS existed", ids("withdrawn", "listing")
)

CLIENT_TOMBSTONES = _tombstones(
    "ae", "d.pk IS NOT NULL AS existed", client_listing_ids_sql("offboarded")
)

COUNTRY_TOMBSTONES = _tombstones(
    "sa",
    "d.version AS previous_version",
    "(SELECT pk AS id FROM search_documents WHERE country = 'sa' AND sk = 'SEGMENT#catalog')",
)

SEARCH_WITHOUT_COUNTRY = """
SELECT pk, sk, country, status, updated_at, version, length(data) AS data_chars
FROM search_documents WHERE country IS DISTINCT FROM 'sa'"""

EMPTIED_SEARCH = """
SELECT count(*) AS rows_deleted, 0::BIGINT AS rows_left,
    ['pk', 'sk', 'country', 'data', 'status', 'updated_at', 'version'] AS column_names
FROM (SELECT DISTINCT pk, sk FROM search_documents)"""
