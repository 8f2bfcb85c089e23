"""DuckDB SQL for the expected results of the validation queries."""

from relist.queries.common_sql import (
    NOISY_TOPICS,
    WITH_COMPARISONS,
    WITH_SOURCE,
    json_elements,
    ids,
    parse_timestamp,
    client_listing_ids_sql,
    payload_sql,
    text,
    to_utc,
)


def _pair_counts_sql(scope_predicate: str) -> str:
    return f"""{WITH_SOURCE}, marks AS (
    SELECT 'AE#' || listing_id AS catalog_id, segment, 'source' AS mark FROM listing_segments
    UNION ALL
    SELECT catalog_id, segment,
        CASE WHEN t.segment IS NULL THEN 'missing' WHEN e.segment IS NULL THEN 'extra'
             ELSE 'present' END
    FROM expected_keys e FULL JOIN country_catalog t USING (catalog_id, segment)
)
SELECT coalesce(segment, 'TOTAL') AS segment,
    count(*) FILTER (mark = 'source') AS source_rows,
    count(*) FILTER (mark IN ('present', 'extra')) AS target_rows,
    count(*) FILTER (mark IN ('present', 'missing')) AS expected_pairs,
    count(*) FILTER (mark = 'present') AS present_pairs,
    count(*) FILTER (mark = 'missing') AS missing_pairs,
    count(*) FILTER (mark = 'extra') AS extra_pairs
FROM six_segments LEFT JOIN (SELECT * FROM marks WHERE {scope_predicate}) USING (segment)
GROUP BY ROLLUP (six_segments.segment)"""


PAIR_COUNTS = _pair_counts_sql("true")

PAIR_COUNTS_OF_LISTINGS = _pair_counts_sql(
    f"catalog_id IN {ids('pilot', 'listing', 'AE#')}"
)

FIRST_MISSING_KEYS = f"""{WITH_SOURCE}
SELECT catalog_id, segment, (row_number() OVER (ORDER BY catalog_id, segment))::INT AS position,
    count(*) OVER () AS missing_total
FROM expected_keys ANTI JOIN catalog_segments USING (catalog_id, segment)
QUALIFY position <= 500"""

MISSING_KEYS = f"""{WITH_SOURCE}
SELECT * FROM expected_keys ANTI JOIN catalog_segments USING (catalog_id, segment)"""

STATE_COUNTS = f"""{WITH_SOURCE}, in_source AS (
    SELECT coalesce(mapped_state, '(none)') AS state, count(*) AS listings FROM states GROUP BY 1
), in_target AS (
    SELECT coalesce(lower(state_type), '(none)') AS state, count(*) AS listings
    FROM country_catalog WHERE segment = 'SEGMENT#STATE' GROUP BY 1
)
SELECT state, coalesce(s.listings, 0) AS source_count, coalesce(t.listings, 0) AS destination_count
FROM in_source s FULL JOIN in_target t USING (state)"""

STATE_MISMATCHES = f"""{WITH_SOURCE}
SELECT listing_id, lower(payload_state) AS source_state, mapped_state,
    t.state_type AS target_state, t.segment IS NOT NULL AS target_present
FROM states s
LEFT JOIN catalog_segments t ON t.catalog_id = 'AE#' || listing_id AND t.segment = s.segment
WHERE NOT coalesce(lower(mapped_state) = lower(t.state_type), false)"""


def _shape_check_sql(segment: str, check_name: str, condition: str) -> str:
    return f"""UNION ALL SELECT 'SEGMENT#{segment}', '{check_name}', count(*)
FROM with_payloads WHERE segment = 'SEGMENT#{segment}' AND ({condition})"""


_NOISY_DIGEST = (
    "coalesce(hashes['media'], hashes['quality_score'], hashes['compliance'])"
)
_STATES_MATCH = f"lower(state_type) = lower({text('payload', 'type')})"

SHAPE_COUNTS = f"""{WITH_SOURCE}, with_payloads AS MATERIALIZED (
    SELECT *, {payload_sql("data")} AS payload FROM country_catalog
)
SELECT segment, 'rows' AS check_name, count(catalog_id) AS row_count
FROM six_segments LEFT JOIN country_catalog USING (segment) GROUP BY segment
{_shape_check_sql("AMENITIES", "data_present", "data NOTNULL")}
{_shape_check_sql("ATTRIBUTES", "data_present", "data NOTNULL")}
{_shape_check_sql("ATTRIBUTES", "type_present", "type NOTNULL")}
{_shape_check_sql("DESCRIPTION", "description_present", "description NOTNULL")}
{_shape_check_sql("PRICE", "data_present", "data NOTNULL")}
{_shape_check_sql("PRICE", "price_type_present", "price_type NOTNULL")}
{_shape_check_sql("METADATA", "hashes_present", "hashes NOTNULL")}
{_shape_check_sql("METADATA", "excluded_keys_present", _NOISY_DIGEST + " NOTNULL")}
{_shape_check_sql("STATE", "state_type_present", "state_type NOTNULL")}
{_shape_check_sql("STATE", "state_type_equals_data_type", _STATES_MATCH)}"""

NEWER_CATALOG_ROWS = f"""{WITH_SOURCE}
SELECT catalog_id, t.segment, {to_utc("row_time")} AS source_time,
    {to_utc(parse_timestamp("coalesce(t.updated_at, t.created_at)"))} AS catalog_time
FROM current_rows s
JOIN catalog_segments t ON t.catalog_id = 'AE#' || listing_id AND t.segment = s.segment
WHERE t.segment IN (SELECT segment FROM six_segments) AND catalog_time > source_time"""

HASH_DRIFT = f"""{WITH_SOURCE}, topics AS (
    SELECT listing_id, s.hashes AS in_source, t.hashes AS in_target,
        unnest(list_distinct(list_concat(map_keys(s.hashes), map_keys(t.hashes)))) AS hash_key
    FROM current_rows s
    JOIN catalog_segments t ON t.catalog_id = 'AE#' || listing_id AND t.segment = s.segment
    WHERE s.segment = 'SEGMENT#METADATA'
)
SELECT listing_id, hash_key, in_source[hash_key] AS source_hash, in_target[hash_key] AS target_hash,
    CASE WHEN source_hash IS NULL THEN 'only_target' WHEN target_hash IS NULL THEN 'only_source'
         ELSE 'changed' END AS drift
FROM topics WHERE hash_key NOT IN {NOISY_TOPICS} AND source_hash IS DISTINCT FROM target_hash"""

REFERENCE_PROBLEMS = f"""{WITH_SOURCE}, judged AS (
    SELECT coalesce(t.pk, 'AE#' || s.pk) AS pk, coalesce(t.sk, s.sk) AS sk,
        'AE#' || listing_id AS expected_catalog_id, t.catalog_id AS actual_catalog_id,
        CASE WHEN t.pk IS NULL THEN 'missing'
             WHEN s.pk IS NULL THEN 'extra'
             WHEN expected_catalog_id IS DISTINCT FROM actual_catalog_id THEN 'wrong_listing'
             WHEN NOT EXISTS (SELECT 1 FROM catalog_segments c WHERE c.catalog_id = t.catalog_id)
                 THEN 'dangling' END AS problem
    FROM source_references s
    FULL JOIN (SELECT * FROM catalog_references WHERE pk ^@ 'AE#REFERENCE#') t
        ON t.pk = 'AE#' || s.pk AND t.sk = s.sk
)
SELECT * FROM judged WHERE problem IS NOT NULL"""

ORPHAN_ROWS = """
SELECT * FROM (
    SELECT 'catalog_segments' AS target, catalog_id AS hash_key, segment AS range_key,
        catalog_id[4:] AS listing_id
    FROM catalog_segments WHERE catalog_id ^@ 'AE#'
    UNION ALL
    SELECT 'catalog_references', pk, sk, catalog_id[4:]
    FROM catalog_references WHERE pk ^@ 'AE#REFERENCE#' AND catalog_id ^@ 'AE#'
    UNION ALL
    SELECT 'search_documents', pk, sk, pk FROM search_documents WHERE country = 'ae'
) ANTI JOIN listing_segments USING (listing_id)"""


def _percent_sql(numerator: str, denominator: str) -> str:
    basis_points = (
        f"floor(10000 * ({numerator}) / nullif({denominator}, 0) + 0.5)::BIGINT"
    )
    return f"(coalesce({basis_points}, 0) * 0.01)::DECIMAL(5, 2)"


_WITH_FINDINGS = f"""{WITH_COMPARISONS}, findings AS (
    SELECT 'media' AS section, listing_id, verdict, is_stale, NULL AS images FROM media_verdicts
    UNION ALL
    SELECT 'catalog', listing_id, verdict, is_stale, NULL FROM catalog_verdicts
    UNION ALL
    SELECT sk[9:], pk, 'document', false, len({json_elements("payload", "images")})
    FROM country_documents WHERE sk IN ('SEGMENT#media', 'SEGMENT#catalog')
), sections AS (
    SELECT unnest(['media', 'catalog']) AS section
)"""

_PRESENCE_COUNTS = """count(*) FILTER (verdict <> 'document') AS source_records,
    count(*) FILTER (verdict = 'document') AS destination_records,
    count(*) FILTER (verdict IN ('ok', 'mismatch')) AS migrated"""


def _search_summary_sql(scope_predicate: str) -> str:
    return f"""{_WITH_FINDINGS}, counts AS (
    SELECT coalesce(section, 'total') AS section, {_PRESENCE_COUNTS},
        count(*) FILTER (verdict = 'mismatch') AS field_mismatches,
        count(*) FILTER (is_stale) AS stale_records
    FROM sections LEFT JOIN (SELECT * FROM findings WHERE {scope_predicate}) USING (section)
    GROUP BY ROLLUP (sections.section)
)
SELECT *, {_percent_sql("migrated", "source_records")} AS success_pct,
    {_percent_sql("migrated - field_mismatches", "if(section = 'total', source_records, migrated)")}
        AS accuracy_pct
FROM counts"""


SEARCH_SUMMARY = _search_summary_sql("true")

SEARCH_SUMMARY_OF_CLIENTS = _search_summary_sql(
    f"listing_id IN {client_listing_ids_sql('agencies')}"
)

SEARCH_PRESENCE = f"""{_WITH_FINDINGS}
SELECT section, {_PRESENCE_COUNTS}, source_records - migrated AS missing_count,
    coalesce(min(listing_id, 10) FILTER (verdict = 'missing'), []) AS missing_sample,
    {_percent_sql("migrated", "source_records")} AS success_pct,
    (100 - success_pct)::DECIMAL(5, 2) AS failed_pct,
    if(section = 'media', coalesce(sum(findings.images), 0), NULL)::BIGINT AS images,
    if(section = 'media', greatest(source_records - destination_records, 0), NULL) AS oversized
FROM sections LEFT JOIN findings USING (section) GROUP BY section"""

MEDIA_COMPARISON = f"{WITH_COMPARISONS} SELECT * FROM media_verdicts"

CATALOG_COMPARISON = f"{WITH_COMPARISONS} SELECT * FROM catalog_verdicts"

MISMATCHES_BY_FIELD = f"""{WITH_COMPARISONS}, pairs AS (
    SELECT listing_id, unnest(['time', 'state', 'price', 'category']) AS of_field,
        unnest([source_time, lower(source_state), source_price, source_category]) AS in_source,
        unnest([document_time, lower(document_state), document_price, document_category])
            AS in_document
    FROM catalog_verdicts WHERE verdict <> 'missing'
)
SELECT field, count(DISTINCT listing_id) AS compared,
    count(DISTINCT listing_id) FILTER (in_source <> in_document) AS differing,
    count(DISTINCT listing_id) FILTER (in_source IS DISTINCT FROM in_document)
        AS differing_with_nulls
FROM (SELECT unnest(['time', 'state', 'price', 'category', 'any']) AS field)
LEFT JOIN (SELECT *, unnest([of_field, 'any']) AS field FROM pairs) USING (field)
GROUP BY field"""

EXACT_SEGMENT_COUNTS = f"""{WITH_SOURCE}
SELECT 'source' AS side, segment, count(listing_id) AS row_count,
    count(DISTINCT listing_id) AS listings, count(DISTINCT client_id) AS clients
FROM six_segments LEFT JOIN listing_segments USING (segment) GROUP BY segment
UNION ALL
SELECT 'target', segment, count(catalog_id), count(DISTINCT catalog_id), count(DISTINCT client_id)
FROM six_segments LEFT JOIN country_catalog USING (segment) GROUP BY segment"""

PREDICTED_MEDIA_SIZES = f"""{WITH_COMPARISONS}, media AS MATERIALIZED (
    SELECT length(data) AS y, {payload_sql("data")} AS payload
    FROM search_documents WHERE sk = 'SEGMENT#media'
), line AS (
    SELECT if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS b, avg(y) - b * avg(x) AS a
    FROM (SELECT y, len({json_elements("payload", "images")}) AS x FROM media) WHERE x IS NOT NULL
)
SELECT *, predicted_chars > 400000 AS likely_oversized FROM (
    SELECT listing_id, source_images AS image_count,
        (SELECT a FROM line) + (SELECT b FROM line) * source_images AS predicted_chars
    FROM media_pairs)"""
