"""DuckDB SQL for the expected results of the queries that read the source."""

from relist.queries.common_sql import (
    WITH_SOURCE,
    json_elements,
    json_boolean,
    ids,
    json_integer,
    json_container,
    number,
    text,
    texts,
)

CURRENT_ROWS = f"""{WITH_SOURCE}
SELECT listing_id, segment, version, updated_at, timezone('UTC', row_time) AS row_time, data,
    (SELECT count(DISTINCT h.version) FROM listing_segments h
     WHERE h.listing_id = c.listing_id AND h.segment = c.segment) AS versions
FROM current_rows c"""


def _expand_column_template(template: str, names: str) -> str:
    """Build one aliased column per name, substituting it for NAME in the template."""
    return ", ".join(
        f"{template.replace('NAME', name)} AS {name}" for name in names.split()
    )


_FIRST_NON_NULL_COLUMNS = _expand_column_template(
    "first(c.NAME ORDER BY c.created_at NULLS LAST, segment) FILTER (c.NAME IS NOT NULL)",
    "client_id location_id reference created_at version first_published_at published_at",
)

BASE_FIELDS = f"""{WITH_SOURCE}
SELECT listing_id, max(updated_at) AS updated_at, {_FIRST_NON_NULL_COLUMNS}
FROM current_rows c GROUP BY listing_id"""

ASSEMBLED_LISTINGS = f"""{WITH_SOURCE}
SELECT listing_id,
    max(client_id) FILTER (segment = 'SEGMENT#METADATA') AS client_id,
    max(data) FILTER (segment = 'SEGMENT#AMENITIES') AS amenities_data,
    max(data) FILTER (segment = 'SEGMENT#ATTRIBUTES') AS attributes_data,
    max(description['en']) FILTER (segment = 'SEGMENT#DESCRIPTION') AS description_en,
    max(data) FILTER (segment = 'SEGMENT#PRICE') AS price_data,
    max(data) FILTER (segment = 'SEGMENT#STATE') AS state_data,
    [name FOR name IN ['AMENITIES', 'ATTRIBUTES', 'DESCRIPTION', 'METADATA', 'PRICE', 'STATE']
     IF NOT list_contains(list(segment), 'SEGMENT#' || name)] AS missing_segments
FROM current_rows GROUP BY listing_id"""

_TEXT = text("payload", "NAME")
_FLAG = json_boolean("payload", "NAME")
_INT = json_integer("payload", "NAME", "INT")
_COLUMN_OR_TEXT = f"coalesce(c.NAME, {_TEXT})"

TYPED_ATTRIBUTES = f"""{WITH_SOURCE}
SELECT listing_id,
    {_expand_column_template(_INT, "age")},
    {_expand_column_template(f"left({_TEXT}, 10)", "available_from")},
    {_expand_column_template(_COLUMN_OR_TEXT, "bathrooms bedrooms category")},
    {_expand_column_template(_TEXT, "developer finishing_type floor_number furnishing_type")},
    {_expand_column_template(_FLAG, "has_garden has_kitchen has_parking_on_site")},
    {_expand_column_template(_TEXT, "land_number living_rooms moj_deed_location_description")},
    {_expand_column_template(_INT, "number_of_floors")},
    {_expand_column_template(_TEXT, "owner_name")},
    {_expand_column_template(_INT, "parking_slots")},
    {_expand_column_template(_TEXT, "plot_number")},
    {_expand_column_template(_INT, "plot_size")},
    {_expand_column_template(_TEXT, "project_status")},
    {number("payload", "size")} AS size,
    {json_integer("payload", "street.Width", "INT")} AS street_width,
    {text("payload", "street.Direction")} AS street_direction,
    {text("payload", "title.en")} AS title_en,
    {text("payload", "title.ar")} AS title_ar,
    {_expand_column_template(_COLUMN_OR_TEXT, "type")},
    {_expand_column_template(_TEXT, "uae_emirate unit_number")}
FROM current_rows c WHERE segment = 'SEGMENT#ATTRIBUTES'"""

_CONDITION = f"""CASE WHEN json_type({json_container("payload", "NAME")}) = 'OBJECT' THEN struct_pack(
    comment := {text("payload", "NAME.comment")}, enabled := {json_boolean("payload", "NAME.enabled")})
END"""

TYPED_PRICES = f"""{WITH_SOURCE}
SELECT listing_id,
    coalesce(c.price_type, {text("payload", "type")}) AS price_type,
    coalesce({json_integer("payload", "amounts.sale")}, {json_integer("payload", "amounts.sell")})::VARCHAR
        AS sale,
    {_expand_column_template(json_integer("payload", "amounts.NAME") + "::VARCHAR", "monthly yearly")},
    {json_integer("payload", "FilterAmount")} AS filter_amount,
    {json_integer("payload", "SortAmount")} AS sort_amount,
    coalesce({json_integer("payload", "downpayment")}, 0) AS downpayment,
    {_expand_column_template(json_integer("payload", "NAME"), "number_of_mortgage_years number_of_cheques")},
    {_expand_column_template(_INT, "minimal_rental_period")},
    {_expand_column_template(_FLAG, "utilities_inclusive on_request")},
    coalesce({texts("payload", "payment_methods")}, []) AS payment_methods,
    {_expand_column_template(_CONDITION, "obligation mortgage value_affected")}
FROM current_rows c WHERE segment = 'SEGMENT#PRICE'"""

TYPED_METADATA = f"""{WITH_SOURCE}
SELECT listing_id, coalesce(reference, listing_id) AS reference,
    coalesce(published_at, first_published_at) AS published_at, client_id, location_id,
    assigned_to_id, broker_id, created_by_id, updated_by_id, first_published_at, web_ids
FROM current_rows WHERE segment = 'SEGMENT#METADATA'"""

STATES_AND_STAGES = f"""{WITH_SOURCE}
SELECT listing_id, written_state AS state_type,
    CASE WHEN written_state IN ('draft', 'draft_pending_approval', 'rejected', 'approved',
            'unpublished', 'validation_requested', 'validation_failed', 'allocation_requested',
            'allocation_failed') THEN 'draft'
         WHEN written_state ^@ 'live' THEN 'live'
         WHEN written_state ^@ 'takendown' THEN 'takendown'
         WHEN written_state ^@ 'archived' THEN 'archived'
         ELSE written_state END AS stage,
    coalesce({text("payload", "stage")}, {text("payload", "stage.S")},
             {text("payload", "M.stage.S")}, {text("payload", "M.stage")}) AS stored_stage,
    coalesce(len({json_elements("payload", "reasons")}), len({json_elements("payload", "M.reasons")}), 0)::INT
        AS reason_count
FROM states"""

STREETS = f"""{WITH_SOURCE}
SELECT listing_id,
    CASE WHEN json_type(payload, '$.street') = 'OBJECT' THEN 'object'
         WHEN json_type({json_container("payload", "street")}) = 'OBJECT' THEN 'json_text'
         ELSE 'other' END AS stored_as,
    {json_integer("payload", "street.Width")} AS width,
    {text("payload", "street.Direction")} AS search_direction,
    lower(search_direction) AS catalog_direction
FROM current_rows
WHERE segment = 'SEGMENT#ATTRIBUTES' AND json_type(payload, '$.street') <> 'NULL'"""

SCOPE_LISTINGS = f"""{WITH_SOURCE}, usable AS (
    SELECT DISTINCT scope_name, id_kind, trim(id_text, ' ') AS id FROM run_scopes WHERE id <> ''
), listed AS (
    SELECT * FROM usable WHERE id_kind = 'listing'
), covered AS (
    SELECT scope_name, id AS listing_id, 'listings' AS basis FROM listed
    UNION ALL
    SELECT scope_name, listing_id, 'clients' FROM usable JOIN owners ON id = client_id
    WHERE id_kind = 'client' AND scope_name NOT IN (SELECT scope_name FROM listed)
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT scope_name) FROM run_scopes
                   ANTI JOIN usable USING (scope_name))), listing_id, 'all'
    FROM (SELECT DISTINCT listing_id FROM listing_segments)
)
SELECT *, (SELECT count(*) FROM current_rows c WHERE c.listing_id = covered.listing_id) AS segments
FROM covered"""

LISTINGS_OF_CLIENTS = f"""{WITH_SOURCE}
SELECT listing_id, client_id FROM owners WHERE client_id IN {ids("agencies", "client")}"""

ROWS_OF_LISTINGS = f"""
SELECT listing_id, segment, version, updated_at, data
FROM listing_segments WHERE listing_id IN {ids("pilot", "listing")}"""

REFERENCES_BY_KEY = f"""
SELECT 'client' AS lookup, pk, sk, client_id, listing_id FROM client_references
WHERE pk ^@ 'REFERENCE#' AND sk IN {ids("agencies", "client", "CLIENT#")}
UNION
SELECT 'listing', pk, sk, client_id, listing_id FROM client_references
WHERE pk = sk AND pk IN {ids("pilot", "listing", "REFERENCE#")}"""

AMENITY_COUNTS = f"""{WITH_SOURCE}, stored AS (
    SELECT {texts("payload")} AS plain,
        list_transform({json_elements("payload", "M.array.L")}, lambda e: {text("e", "S")}) AS typed
    FROM current_rows WHERE segment = 'SEGMENT#AMENITIES'
)
SELECT amenity, count(*) AS listings, count(*) FILTER (plain IS NULL) AS only_typed
FROM (SELECT plain, unnest(list_distinct(coalesce(plain, typed))) AS amenity FROM stored)
GROUP BY amenity"""
