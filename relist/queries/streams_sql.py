"""DuckDB SQL for the expected contents of the streaming sinks after the change feed is processed."""

from relist.queries.common_sql import (
    CATALOG_SEGMENTS_SQL,
    WITH_SOURCE,
    json_integer,
    mapped,
    payload_sql,
    payload_state_sql,
    text,
    to_utc,
    format_utc,
)

_WITH_LATEST_CHANGES = f"""{WITH_SOURCE}, last_changes AS MATERIALIZED (
    SELECT *, 'AE#' || listing_id AS catalog_id, {payload_sql("data")} AS payload FROM segment_changes
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, segment ORDER BY changed_at DESC, change_id DESC) = 1
)"""

SYNCED_CATALOG = f"""{_WITH_LATEST_CHANGES}, applied AS MATERIALIZED (
    SELECT *, if(segment = 'SEGMENT#STATE', {payload_state_sql("payload")}, NULL) AS state
    FROM last_changes WHERE segment IN {CATALOG_SEGMENTS_SQL}
)
SELECT catalog_id, segment, data, {mapped("state")} AS state_type, change_id
FROM applied WHERE op <> 'REMOVE'
UNION ALL
SELECT catalog_id, segment, data, state_type, NULL
FROM catalog_segments ANTI JOIN applied USING (catalog_id, segment)"""

SYNCED_SEARCH_FIELDS = f"""{_WITH_LATEST_CHANGES}, final_segments AS (
    SELECT listing_id, segment, payload FROM last_changes WHERE op <> 'REMOVE'
    UNION ALL
    SELECT listing_id, segment, payload
    FROM current_rows ANTI JOIN last_changes USING (listing_id, segment)
), assembled AS MATERIALIZED (
    SELECT listing_id,
        any_value({payload_state_sql("payload")}) FILTER (segment = 'SEGMENT#STATE') AS state,
        any_value(payload) FILTER (segment = 'SEGMENT#PRICE') AS price,
        any_value(payload) FILTER (segment = 'SEGMENT#ATTRIBUTES') AS attributes
    FROM final_segments GROUP BY listing_id HAVING bool_or(segment = 'SEGMENT#METADATA')
)
SELECT listing_id, {mapped("state")} AS state_type,
    coalesce({json_integer("price", "amounts.sale")}, {json_integer("price", "amounts.sell")})::VARCHAR
        AS sale,
    {text("attributes", "category")} AS category, {text("attributes", "title.en")} AS title_en,
    last_changed_at
FROM assembled JOIN (
    SELECT listing_id, {to_utc("max(changed_at)")} AS last_changed_at FROM segment_changes GROUP BY 1
) USING (listing_id)"""

OPEN_TOMBSTONES = f"""{_WITH_LATEST_CHANGES}
SELECT listing_id AS pk, 'SEGMENT#catalog' AS sk, 'ae' AS country, '{{}}' AS data,
    'listing.updated' AS status, {format_utc("changed_at")} AS updated_at,
    TRY_CAST(floor(epoch(changed_at))::HUGEINT * 1000000000 AS BIGINT) AS version,
    d.pk IS NOT NULL AS existed
FROM last_changes LEFT JOIN search_documents d ON d.pk = listing_id AND d.sk = 'SEGMENT#catalog'
WHERE segment = 'SEGMENT#METADATA' AND op = 'REMOVE'"""

STALE_DOCUMENTS = f"""
SELECT listing_id, version AS document_version, count(DISTINCT change_id) AS missed_changes,
    {to_utc("min(changed_at)")} AS first_missed_at, {to_utc("max(changed_at)")} AS last_missed_at,
    list_sort(list(DISTINCT segment)) AS segments
FROM segment_changes JOIN search_documents ON pk = listing_id
WHERE sk = 'SEGMENT#catalog' AND country = 'ae' AND segment IN {CATALOG_SEGMENTS_SQL}
  AND (version IS NULL OR version < epoch_us(changed_at)::HUGEINT * 1000)
GROUP BY listing_id, version"""

CHANGE_RATES = f"""
SELECT date_trunc('hour', {to_utc("changed_at")}) AS hour_start, segment,
    count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (op = 'REMOVE') AS removes,
    count(DISTINCT change_id) FILTER (logged_at > changed_at + INTERVAL 10 MINUTE) AS late_changes
FROM segment_changes GROUP BY 1, 2"""
