"""DuckDB SQL for the expected state profile. The other payload queries would need recursion."""

from relist.queries.common_sql import WITH_SOURCE, text

STATE_CENSUS = f"""{WITH_SOURCE}, located AS (
    SELECT CASE WHEN {text("payload", "type")} IS NOT NULL THEN 'type'
                WHEN {text("payload", "type.S")} IS NOT NULL THEN 'type.S'
                WHEN {text("payload", "M.type.S")} IS NOT NULL THEN 'M.type.S'
                WHEN {text("payload", "M.type")} IS NOT NULL THEN 'M.type'
                WHEN {text("payload", "S")} IS NOT NULL THEN 'S'
                WHEN state_type IS NOT NULL THEN 'column' ELSE 'nowhere' END AS found_in,
        coalesce(lower(payload_state), lower(state_type), '(none)') AS source_state
    FROM stated_rows
)
SELECT found_in, source_state, catalog_state, count(*) AS listings
FROM located LEFT JOIN state_map USING (source_state) GROUP BY ALL"""
