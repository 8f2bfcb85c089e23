"""Builders for search table rows: catalog documents, media documents and tombstones."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relist.functions.payloads import INT, LENGTH, TEXT, prevent_pushdown, read_payload
from relist.functions.states import StateMap
from relist.functions.times import to_epoch_nanos, format_utc_timestamp
from relist.functions.values import to_compact_json, struct_of
from relist.model import (
    CATALOG_DOCUMENT,
    DOCUMENT_LIMIT,
    MEDIA,
    MEDIA_DOCUMENT,
    Country,
)
from relist.operators.extract import typed_listings
from relist.operators.history import History
from relist.operators.keys import join_skewed
from relist.tables import SEARCH

# The event names that consumers of the search table react to.
LISTING_UPDATED = "listing.updated"
MEDIA_UPDATED = "listing.media.updated"

# The size variants that search exposes for every image.
IMAGE_SIZES = ("full", "medium", "mobile", "small", "thumbnail")

SizeUnit = Literal["chars", "bytes"]


def _user_struct_sql(column: str) -> str:
    return f"if({column} IS NULL, NULL, struct({column} AS id))"


# SQL for each catalog document field, over the typed segments and the listing's base fields.
CATALOG_DOCUMENT_EXPRS = {
    "audit": "struct(coalesce(updated_at, published) AS event, published AS aggregator)",
    "age": "attributes.age",
    "amenities": "amenities",
    "assignedTo": _user_struct_sql("metadata.assigned_to_id"),
    "availableFrom": "attributes.available_from",
    "bathrooms": "attributes.bathrooms",
    "bedrooms": "attributes.bedrooms",
    "category": "attributes.category",
    "client": "struct(metadata.client_id AS id)",
    "createdAt": "created_at",
    "createdBy": _user_struct_sql("metadata.created_by_id"),
    "description": "description",
    "developer": "attributes.developer",
    "finishingType": "attributes.finishing_type",
    "firstPublishedAt": "metadata.first_published_at",
    "floorNumber": "attributes.floor_number",
    "furnishingType": "attributes.furnishing_type",
    "hasGarden": "attributes.has_garden",
    "hasKitchen": "attributes.has_kitchen",
    "hasParkingOnSite": "attributes.has_parking_on_site",
    "id": "listing_id",
    "landNumber": "attributes.land_number",
    "livingRooms": "attributes.living_rooms",
    "location": "struct(metadata.location_id AS id)",
    "mojDeedLocationDescription": "attributes.moj_deed_location_description",
    "numberOfFloors": "attributes.number_of_floors",
    "ownerName": "attributes.owner_name",
    "parkingSlots": "attributes.parking_slots",
    "plotNumber": "attributes.plot_number",
    "plotSize": "attributes.plot_size",
    "price": """struct(
        price.price_type AS type,
        struct(price.sale, price.monthly, price.yearly) AS amounts,
        price.downpayment,
        price.payment_methods AS paymentMethods,
        price.utilities_inclusive AS utilitiesInclusive,
        price.minimal_rental_period AS minimalRentalPeriod,
        price.number_of_mortgage_years AS numberOfMortgageYears,
        price.number_of_cheques AS numberOfCheques,
        price.on_request AS onRequest,
        price.filter_amount,
        price.sort_amount,
        price.obligation,
        price.mortgage,
        price.value_affected AS valueAffected)""",
    "projectStatus": "attributes.project_status",
    "publishedAt": "metadata.published_at",
    "street": "attributes.street",
    "reference": "metadata.reference",
    "size": "attributes.size",
    "state": "struct(state.stage, state.state_type AS type, state.reasons)",
    "title": "attributes.title",
    "type": "attributes.type",
    "uaeEmirate": "attributes.uae_emirate",
    "unitNumber": "attributes.unit_number",
    "updatedAt": "updated_at",
    "updatedBy": _user_struct_sql("metadata.updated_by_id"),
}


def build_search_rows(
    bodies: DataFrame,
    document_type: str,
    status: str,
    country: Country,
    write_time: Column,
    *extra_columns: str,
) -> DataFrame:
    """Wrap listing_id and `data` in the search table envelope, timestamped with `write_time`."""
    envelope = {
        "pk": F.expr("listing_id"),
        "sk": F.lit(document_type),
        "country": F.lit(country.search_code),
        "status": F.lit(status),
        "updated_at": format_utc_timestamp(write_time),
        "version": to_epoch_nanos(write_time),
    }
    return bodies.withColumns(envelope).selectExpr(*SEARCH.columns, *extra_columns)


def build_catalog_bodies(
    history: History, state_map: StateMap, write_time: Column
) -> DataFrame:
    """Return listing_id, the owner's client_id, and all segments as nested JSON in `data`.

    A body is built for every listing with a METADATA row. Null fields are omitted.
    """
    listings = typed_listings(history, state_map).withColumn(
        "published", format_utc_timestamp(write_time)
    )
    body = to_compact_json(struct_of(CATALOG_DOCUMENT_EXPRS)).alias("data")
    return listings.select("listing_id", "metadata.client_id", body)


def build_catalog_documents(
    history: History, state_map: StateMap, country: Country, write_time: Column
) -> DataFrame:
    """Build catalog documents as search rows, with the owner in an extra client_id column."""
    bodies = build_catalog_bodies(history, state_map, write_time)
    return build_search_rows(
        bodies, CATALOG_DOCUMENT, LISTING_UPDATED, country, write_time, "client_id"
    )


def tombstones(
    listings: DataFrame,
    country: Country,
    write_time: Column,
    status: str = LISTING_UPDATED,
    *extra_columns: str,
) -> DataFrame:
    """Build an empty catalog document per listing_id, telling consumers to delete the listing."""
    empty_bodies = listings.withColumn("data", F.lit("{}"))
    return build_search_rows(
        empty_bodies, CATALOG_DOCUMENT, status, country, write_time, *extra_columns
    )


_IMAGE_SCHEMA = {
    "original": {"url": TEXT, "height": INT, "width": INT},
    "watermarked.url": TEXT,
    "source.url": TEXT,
}


def with_images(media: DataFrame) -> DataFrame:
    """Add an `images` column with the URLs and dimensions of each image in a MEDIA payload.

    Missing URLs fall back to the original URL. An image without an original URL becomes a null
    element, preserving array positions.
    """
    images_sql = """transform(coalesce(members.images, array()), image ->
        if(image.original.url IS NULL, NULL, struct(
            image.original.url AS original_url,
            coalesce(image.watermarked_url, image.original.url) AS watermarked_url,
            coalesce(image.source_url, image.original.url) AS source_url,
            coalesce(image.watermarked_url, image.original.url) AS size_url,
            image.original.height AS height,
            image.original.width AS width)))"""
    parsed = media.withColumn(
        "members", read_payload("data", {"images": [_IMAGE_SCHEMA]})
    )
    return parsed.withColumn("images", F.expr(images_sql)).drop("members")


def image_count(payload: str = "data") -> Column:
    """Return the size of a payload's images array, counting nulls, or null if there is no array."""
    return read_payload(payload, {"images": LENGTH})["images"]


def build_media_documents(
    history: History, country: Country, write_time: Column
) -> DataFrame:
    """Build a media document for each current MEDIA row, with an extra image_count column.

    The trace ID is derived from the listing and write time, so task retries write identical bytes.
    """
    size_variant_sql = """struct(image.height AS height, image.width AS width,
                     struct(image.size_url AS url) AS jpg, struct(image.size_url AS url) AS webp)"""
    body_sql = f"""struct(
        struct(
            coalesce(created_at, published) AS event,
            published AS aggregator,
            regexp_replace(md5(concat_ws('#', country, listing_id, published)),
                '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-8$4-$5') AS trace_id
        ) AS audit,
        client_id,
        country,
        created_at AS createdAt,
        listing_id AS id,
        transform(images, image -> if(image IS NULL, NULL, struct(
            struct(image.original_url AS url) AS original,
            struct(image.watermarked_url AS url) AS watermarked,
            struct(image.source_url AS url) AS source,
            struct({", ".join(f"{size_variant_sql} AS `{name}`" for name in IMAGE_SIZES)}) AS sizes
        ))) AS images,
        version,
        cast(map() AS map<string,string>) AS videos)"""
    media = with_images(
        history.current_of(MEDIA, "data", "client_id", "created_at", "version")
    )
    bodies = media.withColumns(
        {
            "country": F.lit(country.search_code),
            "published": format_utc_timestamp(write_time),
        }
    ).withColumns(
        {
            "data": to_compact_json(F.expr(body_sql)),
            "image_count": F.array_size("images"),
        }
    )
    return build_search_rows(
        bodies, MEDIA_DOCUMENT, MEDIA_UPDATED, country, write_time, "image_count"
    )


def filter_documents(
    documents: DataFrame, country: Country, document_type: str
) -> DataFrame:
    """Filter documents by country and type. The country must be an exact lowercase match."""
    return documents.filter(country.has_document()).filter(f"sk = '{document_type}'")


def filter_documents_by_clients(documents: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the documents whose JSON references one of `clients`, with that client_id added."""
    schema = {"client_id": TEXT, "client": {"id": TEXT}}
    parsed = documents.withColumn(
        "members", prevent_pushdown(read_payload("data", schema))
    )
    with_client_id = parsed.withColumn(
        "client_id", F.expr("coalesce(members.client_id, members.client.id)")
    )
    return join_skewed(with_client_id.drop("members"), "client_id", clients, salt="pk")


def is_oversized(limit: int = DOCUMENT_LIMIT, unit: SizeUnit = "chars") -> Column:
    """Return whether `data` exceeds the size limit; false for null data.

    The unit matters for Arabic text, which takes two bytes per character.
    """
    length_function = {"chars": "length", "bytes": "octet_length"}[unit]
    return F.expr(f"({length_function}(data) > {limit:d}) IS TRUE")


def compute_size_statistics(
    documents: DataFrame, limit: int = DOCUMENT_LIMIT
) -> DataFrame:
    """Compute size statistics and oversized counts per country and document type."""
    sizes = documents.selectExpr(
        "coalesce(country, '(none)') AS country",
        "sk",
        "cast(length(data) AS bigint) AS chars",
        "cast(octet_length(data) AS bigint) AS bytes",
    )
    aggregates = (
        "count(*) AS documents",
        "min(chars) AS min_chars",
        "max(chars) AS max_chars",
        "avg(chars) AS mean_chars",
        "max(bytes) AS max_bytes",
        f"count_if(chars > {limit:d}) AS over_in_chars",
        f"count_if(bytes > {limit:d}) AS over_in_bytes",
    )
    return sizes.groupBy("country", "sk").agg(*map(F.expr, aggregates))
