"""Expected results of the CLI queries, in DuckDB SQL."""

from relist.queries.common_sql import ids, null_safe_in, client_listing_ids_sql
from relist.queries.transfer_sql import WITH_UPSERTS

_SEGMENTS = "(SELECT count(*) FROM catalog_segments)"
_REFERENCES = "(SELECT count(*) FROM catalog_references)"
_DOCUMENTS = "(SELECT count(*) FROM search_documents)"

CATALOG_JOB_OUTCOMES = f"""{WITH_UPSERTS}, inserted AS (
    SELECT * FROM flagged_puts WHERE NOT replaced AND listing_id IN {client_listing_ids_sql("strangers")}
)
SELECT 'guard' AS run_name, 'refused' AS outcome,
    {_SEGMENTS} AS catalog_rows, {_REFERENCES} AS reference_rows
UNION ALL
SELECT 'wipe', 'deleted',
    (SELECT count(*) FROM catalog_segments WHERE NOT catalog_id ^@ 'AE#'),
    (SELECT count(*) FROM catalog_references WHERE NOT pk ^@ 'AE#REFERENCE#')
UNION ALL
SELECT 'both',
    if(EXISTS {ids("mixed", "listing")} OR EXISTS {ids("mixed", "client")}, 'deleted', 'refused'),
    (SELECT count(*) FROM catalog_segments
     WHERE catalog_id NOT IN {ids("mixed", "listing", "AE#")}),
    (SELECT count(*) FROM catalog_references
     WHERE NOT (pk ^@ 'AE#REFERENCE#' AND {null_safe_in("catalog_id", ids("mixed", "listing", "AE#"))}
                AND {null_safe_in("client_id", ids("mixed", "client"))}))
UNION ALL
SELECT 'nobody', if(EXISTS {client_listing_ids_sql("strangers")}, 'migrated', 'stopped'),
    {_SEGMENTS} + (SELECT count(*) FROM inserted WHERE target = 'catalog_segments'),
    {_REFERENCES} + (SELECT count(*) FROM inserted WHERE target = 'catalog_references'
                     AND range_key IN {ids("strangers", "client", "CLIENT#")})"""

SEARCH_JOB_OUTCOMES = f"""{WITH_UPSERTS}
SELECT 'search' AS mode, {_SEGMENTS} AS catalog_rows, {_REFERENCES} AS reference_rows,
    (SELECT count(*) FROM (SELECT pk, sk FROM search_documents
                           UNION SELECT listing_id, 'SEGMENT#catalog' FROM owners)) AS search_rows,
    false AS report_written
UNION ALL
SELECT 'search-delete', {_SEGMENTS}, {_REFERENCES},
    (SELECT count(*) FROM search_documents
     WHERE country IS DISTINCT FROM 'ae' OR sk <> 'SEGMENT#catalog'), false
UNION ALL
SELECT 'DELETE', {_SEGMENTS}, {_REFERENCES},
    (SELECT count(*) FROM search_documents WHERE country IS DISTINCT FROM 'ae'), false
UNION ALL
SELECT unnest(['validate', 'search-validate']), {_SEGMENTS}, {_REFERENCES}, {_DOCUMENTS}, true
UNION ALL
SELECT 'migrate',
    (SELECT count(*) FROM merged WHERE target = 'catalog_segments'),
    (SELECT count(*) FROM merged WHERE target = 'catalog_references'), {_DOCUMENTS}, true"""
