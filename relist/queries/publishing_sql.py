"""DuckDB SQL for the expected results of the publishing queries."""

from relist.queries.common_sql import (
    PUBLISHED_AT,
    WITH_COMPARISONS,
    WITH_SOURCE,
    json_elements,
    ids,
    json_integer,
    payload_sql,
    text,
)

SEARCH_AFTER_REPUBLISHING = f"""{WITH_SOURCE}, fresh AS (
    SELECT listing_id AS pk, 'SEGMENT#catalog' AS sk, client_id
    FROM owners WHERE client_id IN {ids("agencies", "client")}
), held AS MATERIALIZED (
    SELECT *, {payload_sql("data")} AS payload FROM search_documents
)
SELECT pk, sk, 'ae' AS country, 'listing.updated' AS status, {PUBLISHED_AT},
    if(held.pk IS NULL, 'inserted', 'replaced') AS action, client_id
FROM fresh LEFT JOIN held USING (pk, sk)
UNION ALL
SELECT pk, sk, country, status, updated_at, version, 'kept', {text("payload", "client.id")}
FROM held ANTI JOIN fresh USING (pk, sk)"""

RESYNCED_DOCUMENTS = f"""{WITH_COMPARISONS}
SELECT listing_id AS pk, verdict AS reason, d.version AS previous_version,
    1751328000000000000 AS version, written_state AS state_type, 'ok' AS verdict_after
FROM catalog_verdicts LEFT JOIN states USING (listing_id)
LEFT JOIN search_documents d ON d.pk = listing_id AND d.sk = 'SEGMENT#catalog'
WHERE verdict <> 'ok'"""

IMAGE_VARIANTS = f"""{WITH_SOURCE}, listed AS (
    SELECT listing_id, {json_elements("payload", "images")} AS images
    FROM current_rows WHERE segment = 'SEGMENT#MEDIA'
), placed AS MATERIALIZED (
    SELECT listing_id, (generate_subscripts(images, 1) - 1)::INT AS position,
        TRY_CAST((unnest(images) ->> '$') AS JSON) AS stored
    FROM listed
), screened AS MATERIALIZED (
    SELECT *, if({text("stored", "original.url")} IS NULL, NULL, stored) AS image FROM placed
)
SELECT listing_id, position, image IS NOT NULL AS usable,
    {text("image", "original.url")} AS original_url,
    coalesce({text("image", "watermarked.url")}, original_url) AS watermarked_url,
    coalesce({text("image", "source.url")}, original_url) AS source_url,
    watermarked_url AS size_url,
    {json_integer("image", "original.height", "INT")} AS height,
    {json_integer("image", "original.width", "INT")} AS width
FROM screened"""

DOCUMENTS_OF_CLIENTS = f"""{WITH_COMPARISONS}
SELECT pk, sk,
    coalesce({text("payload", "client_id")}, {text("payload", "client.id")}) AS client_id,
    updated_at
FROM country_documents WHERE client_id IN {ids("agencies", "client")}"""

DOCUMENT_SIZES = """
SELECT coalesce(country, '(none)') AS country, sk, count(*) AS documents,
    min(length(data)) AS min_chars, max(length(data)) AS max_chars,
    avg(length(data)) AS mean_chars, max(strlen(data)) AS max_bytes,
    count(*) FILTER (length(data) > 400000) AS over_in_chars,
    count(*) FILTER (strlen(data) > 400000) AS over_in_bytes
FROM search_documents GROUP BY 1, 2"""
