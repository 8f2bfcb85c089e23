"""Shared helpers and CTEs for the DuckDB SQL that computes each query's expected result.

This SQL shares no code or constants with the Spark jobs, so it validates them independently.
"""


def payload_sql(expr: str) -> str:
    parsed = f"TRY_CAST({expr} AS JSON)"
    return f"""CASE WHEN json_exists({parsed}, '$.struct') OR json_exists({parsed}, '$.array')
        THEN TRY_CAST(coalesce({parsed} ->> '$.struct', {parsed} ->> '$.array') AS JSON)
        ELSE {parsed} END"""


def json_container(expr: str, path: str) -> str:
    """Return SQL for the object or array at a dotted path, parsing JSON-encoded strings too."""
    for name in filter(None, path.split(".")):
        expr = f"TRY_CAST(({expr} ->> '$.{name}') AS JSON)"
    return expr


def _json_member(expr: str, path: str) -> str:
    parent_path, _, name = path.rpartition(".")
    return f"({json_container(expr, parent_path)} -> '$.{name}')" if name else expr


def text(expr: str, path: str = "") -> str:
    member = _json_member(expr, path)
    return f"""CASE
        WHEN json_type({member}) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN {member} ->> '$'
        WHEN json_type({member}) = 'DOUBLE' AND TRY_CAST({member} AS DOUBLE) % 1 = 0
            THEN TRY_CAST(({member} ->> '$') AS HUGEINT)::VARCHAR END"""


def json_boolean(expr: str, path: str) -> str:
    lowered = f"lower({_json_member(expr, path)} ->> '$')"
    return f"CASE {lowered} WHEN 'true' THEN true WHEN 'false' THEN false END"


def _json_numeric_text(expr: str, path: str) -> str:
    member = _json_member(expr, path)
    when_clauses = " ".join(
        f"WHEN json_type({member}, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN {member} ->> '{json_path}'"
        for json_path in ("$", "$.double", "$.long")
    )
    return rf"""CASE {when_clauses}
        WHEN regexp_full_match({member} ->> '$', '-?\d+(\.\d+)?') THEN {member} ->> '$' END"""


def number(expr: str, path: str) -> str:
    return f"TRY_CAST({_json_numeric_text(expr, path)} AS DOUBLE)"


def json_integer(expr: str, path: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc(TRY_CAST({_json_numeric_text(expr, path)} AS DECIMAL(38, 15))) AS {sql_type})"


def json_elements(expr: str, path: str = "") -> str:
    container = json_container(expr, path)
    return f"CASE WHEN json_type({container}) = 'ARRAY' THEN json_extract({container}, '$[*]') END"


def texts(expr: str, path: str = "") -> str:
    return f"list_transform({json_elements(expr, path)}, lambda element: {text('element')})"


def payload_state_sql(expr: str) -> str:
    paths = ("type", "type.S", "M.type.S", "M.type", "S")
    return f"coalesce({', '.join(text(expr, path) for path in paths)})"


def mapped(state: str) -> str:
    lookup = f"(SELECT catalog_state FROM state_map WHERE state_map.source_state = lower({state}))"
    return f"coalesce({lookup}, lower({state}))"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"""


def to_utc(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def format_utc(timestamp: str) -> str:
    return f"strftime({to_utc(timestamp)}, '%Y-%m-%dT%H:%M:%SZ')"


def ids(scope: str, id_kind: str, prefix: str = "") -> str:
    return f"""(SELECT DISTINCT '{prefix}' || trim(id_text, ' ') AS id FROM run_scopes
        WHERE scope_name = '{scope}' AND id_kind = '{id_kind}' AND trim(id_text, ' ') <> '')"""


def client_listing_ids_sql(scope: str, prefix: str = "") -> str:
    return f"""(SELECT '{prefix}' || listing_id AS id FROM owners
        WHERE client_id IN {ids(scope, "client")})"""


def null_safe_in(expr: str, values_sql: str) -> str:
    """Return an IN predicate that evaluates to false instead of null for a null value."""
    return f"coalesce({expr} IN {values_sql}, false)"


CATALOG_SEGMENTS_SQL = """('SEGMENT#AMENITIES', 'SEGMENT#ATTRIBUTES', 'SEGMENT#DESCRIPTION',
    'SEGMENT#PRICE', 'SEGMENT#METADATA', 'SEGMENT#STATE')"""

NOISY_TOPICS = "('media', 'quality_score', 'compliance')"

PUBLISHED_AT = "'2025-07-01T00:00:00Z' AS updated_at, 1751328000000000000 AS version"

# Shared WITH clause; append further CTEs or the final SELECT to complete the statement.
WITH_SOURCE = f"""
WITH timed_rows AS (
    SELECT *, {parse_timestamp("coalesce(updated_at, created_at)")} AS row_time FROM listing_segments
), current_rows AS MATERIALIZED (
    SELECT *, {payload_sql("data")} AS payload FROM timed_rows
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, segment ORDER BY row_time DESC NULLS LAST, version DESC) = 1
), owners AS (
    SELECT listing_id, client_id FROM current_rows WHERE segment = 'SEGMENT#METADATA'
), stated_rows AS MATERIALIZED (
    SELECT *, {payload_state_sql("payload")} AS payload_state
    FROM current_rows WHERE segment = 'SEGMENT#STATE'
), states AS (
    SELECT *, {mapped("payload_state")} AS mapped_state,
        {mapped("coalesce(payload_state, state_type)")} AS written_state
    FROM stated_rows
), source_references AS (
    SELECT DISTINCT * FROM client_references WHERE starts_with(pk, 'REFERENCE#')
), expected_keys AS (
    SELECT DISTINCT 'AE#' || listing_id AS catalog_id, segment
    FROM listing_segments WHERE segment IN {CATALOG_SEGMENTS_SQL}
), country_catalog AS (
    SELECT * FROM catalog_segments WHERE starts_with(catalog_id, 'AE#')
), six_segments AS (
    SELECT unnest(list_value{CATALOG_SEGMENTS_SQL}) AS segment
)"""

WITH_COMPARISONS = f"""{WITH_SOURCE}, country_documents AS MATERIALIZED (
    SELECT *, {payload_sql("data")} AS payload FROM search_documents WHERE country = 'ae'
), media_pairs AS MATERIALIZED (
    SELECT s.listing_id,
        coalesce(s.updated_at, s.created_at) AS source_time,
        coalesce(len({json_elements("s.payload", "images")}), 0)::INT AS source_images,
        d.updated_at AS document_time,
        len({json_elements("d.payload", "images")})::INT AS document_images,
        d.pk
    FROM current_rows s
    LEFT JOIN country_documents d ON d.pk = s.listing_id AND d.sk = 'SEGMENT#media'
    WHERE s.segment = 'SEGMENT#MEDIA'
), media_verdicts AS (
    SELECT * EXCLUDE (pk), coalesce(document_time < source_time, false) AS is_stale,
        CASE WHEN pk IS NULL THEN 'missing'
             WHEN document_time < source_time OR source_images <> document_images THEN 'mismatch'
             ELSE 'ok' END AS verdict
    FROM media_pairs
), catalog_pairs AS MATERIALIZED (
    SELECT o.listing_id,
        (SELECT max(c.updated_at) FROM current_rows c WHERE c.listing_id = o.listing_id)
            AS source_time,
        s.mapped_state AS source_state,
        {json_integer("p.payload", "amounts.sale")}::VARCHAR AS source_price,
        coalesce(a.category, {text("a.payload", "category")}) AS source_category,
        {text("d.payload", "updatedAt")} AS document_time,
        {text("d.payload", "state.type")} AS document_state,
        {text("d.payload", "price.amounts.sale")} AS document_price,
        {text("d.payload", "category")} AS document_category,
        d.pk
    FROM owners o
    LEFT JOIN states s ON s.listing_id = o.listing_id
    LEFT JOIN current_rows p ON p.listing_id = o.listing_id AND p.segment = 'SEGMENT#PRICE'
    LEFT JOIN current_rows a ON a.listing_id = o.listing_id AND a.segment = 'SEGMENT#ATTRIBUTES'
    LEFT JOIN country_documents d ON d.pk = o.listing_id AND d.sk = 'SEGMENT#catalog'
), catalog_verdicts AS (
    SELECT * EXCLUDE (pk), coalesce(document_time < source_time, false) AS is_stale,
        CASE WHEN pk IS NULL THEN 'missing'
             WHEN source_time <> document_time OR lower(source_state) <> lower(document_state)
               OR source_price <> document_price OR source_category <> document_category
             THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM catalog_pairs
)"""


def typed_string_sql(expr: str, tag: str = "S") -> str:
    """Return SQL for a typed value's `tag` field, provided it is the only field and a string."""
    return f"""CASE
        WHEN json_keys({expr}) = ['{tag}'] AND json_type({expr}, '$.{tag}') = 'VARCHAR'
        THEN ({expr}) ->> '$.{tag}' END"""


EXPORTED_ITEMS = """(
    SELECT * FROM (SELECT line_id, TRY_CAST(body AS JSON) -> '$.Item' AS item FROM export_lines)
    WHERE json_type(item) = 'OBJECT')"""
