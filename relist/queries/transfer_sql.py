"""The results of the transfer queries, in DuckDB SQL."""

from relist.queries.common_sql import (
    NOISY_TOPICS,
    CATALOG_SEGMENTS_SQL,
    WITH_SOURCE,
    json_elements,
    ids,
    mapped,
    null_safe_in,
    text,
    texts,
    format_utc,
)
from relist.tables import PROGRESS_LOG

WITH_UPSERTS = f"""{WITH_SOURCE}, puts AS (
    SELECT 'catalog_segments' AS target, 'AE#' || c.listing_id AS hash_key, c.segment AS range_key,
        c.listing_id, c.created_at, c.updated_at, s.written_state AS state_type
    FROM current_rows c LEFT JOIN states s USING (listing_id, segment)
    WHERE c.segment IN {CATALOG_SEGMENTS_SQL}
    UNION ALL
    SELECT 'catalog_references', 'AE#' || pk, sk, listing_id, created_at, NULL, NULL
    FROM source_references
), held AS (
    SELECT 'catalog_segments' AS target, catalog_id AS hash_key, segment AS range_key,
        created_at, updated_at, state_type, starts_with(catalog_id, 'AE#') AS of_country
    FROM catalog_segments
    UNION ALL
    SELECT 'catalog_references', pk, sk, created_at, NULL, NULL, starts_with(pk, 'AE#REFERENCE#')
    FROM catalog_references
), flagged_puts AS (
    SELECT puts.*, held.of_country IS NOT NULL AS replaced
    FROM puts LEFT JOIN held USING (target, hash_key, range_key)
), merged AS (
    SELECT target, hash_key, range_key, if(replaced, 'replaced', 'inserted') AS action,
        created_at, updated_at, state_type, false AS is_leftover
    FROM flagged_puts
    UNION ALL
    SELECT target, hash_key, range_key, 'kept', created_at, updated_at, state_type, of_country
    FROM held ANTI JOIN puts USING (target, hash_key, range_key)
)"""

TARGETS_AFTER_TRANSFER = f"{WITH_UPSERTS} SELECT * EXCLUDE (is_leftover) FROM merged"

TARGETS_AFTER_CLEAN_TRANSFER = f"{TARGETS_AFTER_TRANSFER} WHERE NOT is_leftover"

TARGETS_UNDER_DECLARED_KEYS = f"""{WITH_UPSERTS}, pointing AS (
    SELECT m.*, CASE WHEN m.target = 'catalog_segments' THEN m.hash_key
                     WHEN action = 'kept' THEN r.catalog_id ELSE 'AE#' || p.listing_id END AS id
    FROM merged m
    LEFT JOIN puts p USING (target, hash_key, range_key)
    LEFT JOIN catalog_references r ON r.pk = m.hash_key AND r.sk = m.range_key
)
SELECT target, if(target = 'catalog_segments', 'PK', 'ref') AS hash_name,
    if(target = 'catalog_segments', 'SK', 'holder') AS range_name,
    hash_key, range_key, id AS catalog_id, created_at, state_type, action
FROM pointing
WHERE NOT ({null_safe_in("pointing.id", ids("withdrawn", "listing", "AE#"))}
           AND (target = 'catalog_segments' OR starts_with(hash_key, 'AE#REFERENCE#')))"""

_UPSERTED_KEYS = f"""{WITH_UPSERTS}
SELECT target, hash_key, range_key, 'AE#' || listing_id AS catalog_id, updated_at, replaced
FROM flagged_puts"""

UPSERTED_KEYS_FOR_LISTINGS = (
    f"{_UPSERTED_KEYS} WHERE listing_id IN {ids('pilot', 'listing')}"
)

UPSERTED_KEYS_FOR_CLIENTS = f"""{WITH_UPSERTS}
SELECT target, hash_key, range_key, client_id AS owner_id, updated_at, replaced
FROM flagged_puts JOIN owners USING (listing_id)
WHERE client_id IN {ids("agencies", "client")}
  AND (target = 'catalog_segments' OR range_key IN {ids("agencies", "client", "CLIENT#")})"""

LOG_GAPS = f"""
WITH planned AS (
    SELECT unnest(['REFERENCES', 'AMENITIES', 'ATTRIBUTES', 'DESCRIPTION', 'PRICE', 'METADATA',
                   'STATE']) AS step, id AS listing_id
    FROM {ids("pilot", "listing")}
), done AS (
    SELECT * FROM {PROGRESS_LOG.name} WHERE outcome IN ('written', 'empty')
)
SELECT step, listing_id, if(count(entry_id) = 0, 'never_logged', 'unfinished') AS gap,
    count(DISTINCT entry_id) AS attempts
FROM (SELECT * FROM planned ANTI JOIN done USING (step, listing_id))
LEFT JOIN {PROGRESS_LOG.name} USING (step, listing_id)
GROUP BY step, listing_id
UNION ALL
SELECT step, listing_id, 'unexpected', count(DISTINCT entry_id)
FROM {PROGRESS_LOG.name} ANTI JOIN planned USING (step, listing_id)
GROUP BY step, listing_id"""

UPSERTED_KEYS_ON_RESUME = f"""{_UPSERTED_KEYS}
WHERE listing_id IN (SELECT listing_id FROM ({LOG_GAPS}) WHERE gap <> 'unexpected')"""

MIGRATED_REFERENCES = f"""{WITH_SOURCE}
SELECT 'AE#' || s.pk AS pk, s.sk, s.client_id, 'AE#' || listing_id AS catalog_id, s.created_at,
    t.pk IS NOT NULL AS replaced
FROM source_references s LEFT JOIN catalog_references t ON t.pk = 'AE#' || s.pk AND t.sk = s.sk"""

_COPIED_COLUMNS = (
    "'AE#' || listing_id AS catalog_id, segment, version, created_at, updated_at"
)

MIGRATED_AMENITIES = f"""{WITH_SOURCE}
SELECT {_COPIED_COLUMNS}, nullif({texts("payload")}, []) AS amenities
FROM current_rows WHERE segment = 'SEGMENT#AMENITIES'"""

MIGRATED_DESCRIPTIONS = f"""{WITH_SOURCE}
SELECT {_COPIED_COLUMNS}, list_sort(map_keys(description)) AS languages,
    description['en'] AS description_en, description['ar'] AS description_ar
FROM current_rows WHERE segment = 'SEGMENT#DESCRIPTION'"""

MIGRATED_PRICES = f"""{WITH_SOURCE}
SELECT 'AE#' || listing_id AS catalog_id, s.segment, s.created_at, s.updated_at, s.price_type,
    s.type, s.data, t.segment IS NOT NULL AS replaced
FROM current_rows s
LEFT JOIN catalog_segments t ON t.catalog_id = 'AE#' || listing_id AND t.segment = s.segment
WHERE s.segment = 'SEGMENT#PRICE'"""

MIGRATED_METADATA = f"""{WITH_SOURCE}
SELECT 'AE#' || listing_id AS catalog_id, segment, version, client_id, location_id, created_by_id,
    updated_by_id, assigned_to_id, broker_id, reference, listing_advertisement_number, web_id,
    web_ids, first_published_at, coalesce(published_at, first_published_at) AS published_at,
    created_at, updated_at,
    nullif(list_sort([e FOR e IN map_entries(hashes) IF e.key NOT IN {NOISY_TOPICS}]), []) AS hashes
FROM current_rows WHERE segment = 'SEGMENT#METADATA'"""

_REASON = "TRY_CAST((reason ->> '$') AS JSON)"

MIGRATED_STATES = f"""{WITH_SOURCE}
SELECT {_COPIED_COLUMNS}, written_state AS state_type,
    nullif(list_transform(
        coalesce({json_elements("payload", "reasons")}, {json_elements("payload", "M.reasons")}),
        lambda reason: struct_pack(ar := {text(_REASON, "ar")}, en := {text(_REASON, "en")})
    ), []) AS reasons
FROM states"""


def _populated_fields_sql(*names: str) -> str:
    flagged = (f"if(data.struct.{name} IS NULL, NULL, '{name}')" for name in names)
    return f"[name FOR name IN [{', '.join(flagged)}] IF name IS NOT NULL]"


_POPULATED_ATTRIBUTE_FIELDS = _populated_fields_sql(
    *"age bathrooms bedrooms category developer has_garden owner_name".split(),
    *"plot_number plot_size size street title type".split(),
)
_POPULATED_PRICE_FIELDS = _populated_fields_sql(
    "amounts", "downpayment", "mortgage", "obligation", "payment_methods", "type"
)

MIGRATED_TYPED_ROWS = f"""
SELECT DISTINCT 'SA#' || listing_id AS catalog_id, sk AS segment, updated_at,
    CASE sk WHEN 'SEGMENT#ATTRIBUTES' THEN {_POPULATED_ATTRIBUTE_FIELDS}
            WHEN 'SEGMENT#PRICE' THEN {_POPULATED_PRICE_FIELDS} END AS kept_fields,
    if(sk = 'SEGMENT#AMENITIES', nullif(data.array, []), NULL) AS amenities,
    if(sk = 'SEGMENT#STATE', {mapped("coalesce(l.data.struct.type, l.state_type)")}, NULL)
        AS state_type,
    if(sk = 'SEGMENT#METADATA',
       nullif(list_sort([k FOR k IN map_keys(hashes.m) IF k NOT IN {NOISY_TOPICS}]), []),
       NULL) AS hash_keys
FROM legacy_segments l WHERE sk IN {CATALOG_SEGMENTS_SQL}"""

CHECKS_AFTER_TRANSFER = f"""{WITH_SOURCE}, written AS (
    SELECT segment, true AS expected FROM expected_keys
    UNION ALL
    SELECT segment, false FROM country_catalog ANTI JOIN expected_keys USING (catalog_id, segment)
)
SELECT segment, count(*) FILTER (expected) AS expected_pairs, count(expected) AS target_rows,
    0::BIGINT AS missing_pairs, count(*) FILTER (NOT expected) AS extra_pairs,
    if(segment = 'SEGMENT#STATE', (SELECT count(*) FROM states WHERE mapped_state IS NULL), NULL)
        AS state_mismatches
FROM six_segments LEFT JOIN written USING (segment) GROUP BY segment"""

CATALOG_AFTER_UPSERT = f"""
WITH batch AS (
    SELECT 'AE#' || listing_id AS catalog_id, segment, data, changed_at FROM segment_changes
    WHERE op <> 'REMOVE' AND segment IN {CATALOG_SEGMENTS_SQL}
    QUALIFY row_number() OVER (PARTITION BY listing_id, segment ORDER BY change_id DESC) = 1
)
SELECT catalog_id, segment, b.data, NULL::VARCHAR AS created_at,
    {format_utc("changed_at")} AS updated_at, NULL::VARCHAR AS client_id,
    if(t.segment IS NULL, 'inserted', 'replaced') AS action
FROM batch b LEFT JOIN catalog_segments t USING (catalog_id, segment)
UNION ALL
SELECT catalog_id, segment, data, created_at, updated_at, client_id, 'kept'
FROM catalog_segments ANTI JOIN batch USING (catalog_id, segment)"""
