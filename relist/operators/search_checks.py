"""Reconcile the search table against its source.

A *comparison* is a full outer join of source listings and documents, with one row per listing. Its
`verdict` is 'ok', 'mismatch', 'missing' (no document) or 'extra' (no source). Reports aggregate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relist.functions.payloads import BIGINT, TEXT, read_payload
from relist.functions.states import StateMap, with_payload_state
from relist.functions.values import percentage
from relist.model import (
    ATTRIBUTES,
    CATALOG_DOCUMENT,
    MEDIA,
    MEDIA_DOCUMENT,
    METADATA,
    PRICE,
    STATE,
    Country,
)
from relist.operators.documents import filter_documents, image_count
from relist.operators.history import History
from relist.operators.keys import listed, union_by_name

# Maps each compared field to its SQL expressions: (source value, document value).
FieldPairs = dict[str, tuple[str, str]]

CATALOG_FIELDS = {
    "time": ("source_time", "document_time"),
    "state": ("lower(source_state)", "lower(document_state)"),
    "price": ("source_price", "document_price"),
    "category": ("source_category", "document_category"),
}
MEDIA_FIELDS = {
    # Media documents only record their write time, so only a stale timestamp is a mismatch.
    "time": ("false", "is_stale"),
    "images": ("source_images", "document_images"),
}

SECTIONS = ("media", "catalog")


def mismatch_sql(source_sql: str, document_sql: str, nulls_count: bool = False) -> str:
    """Return a SQL inequality predicate. A null on one side is a mismatch only if `nulls_count`."""
    if nulls_count:
        return f"({source_sql} IS DISTINCT FROM {document_sql})"
    return f"(({source_sql} <> {document_sql}) IS TRUE)"


def _any_mismatch_sql(fields: FieldPairs, nulls_count: bool = False) -> str:
    return " OR ".join(mismatch_sql(*pair, nulls_count) for pair in fields.values())


def _compare_with_documents(
    source_df: DataFrame, documents_df: DataFrame, fields: FieldPairs
) -> DataFrame:
    joined_df = source_df.selectExpr("*", "true AS in_source").join(
        documents_df.selectExpr("*", "true AS published"), "listing_id", "full"
    )
    verdict_sql = f"""CASE WHEN in_source IS NULL THEN 'extra' WHEN published IS NULL THEN 'missing'
                       WHEN {_any_mismatch_sql(fields)} THEN 'mismatch' ELSE 'ok' END AS verdict"""
    return (
        joined_df.selectExpr("*", "(document_time < source_time) IS TRUE AS is_stale")
        .selectExpr("*", verdict_sql)
        .drop("in_source", "published")
    )


def compare_media_documents(
    history: History, documents_df: DataFrame, country: Country
) -> DataFrame:
    """Compare MEDIA rows with media documents, flagging stale documents and unequal image counts."""
    source_df = (
        history.current_of(MEDIA, "data", "updated_at", "created_at")
        .withColumn("images", image_count())
        .selectExpr(
            "listing_id",
            "coalesce(updated_at, created_at) AS source_time",
            "coalesce(images, 0) AS source_images",
        )
    )
    published_df = (
        history.restrict(filter_documents(documents_df, country, MEDIA_DOCUMENT), "pk")
        .withColumn("document_images", image_count())
        .selectExpr(
            "pk AS listing_id", "updated_at AS document_time", "document_images"
        )
    )
    return _compare_with_documents(source_df, published_df, MEDIA_FIELDS)


def compare_catalog_documents(
    history: History, documents_df: DataFrame, country: Country, state_map: StateMap
) -> DataFrame:
    """Compare listings that have a METADATA segment with catalog documents on `CATALOG_FIELDS`."""
    payload_schema = dict.fromkeys(
        ("updatedAt", "state.type", "price.amounts.sale", "category"), TEXT
    )
    published_df = (
        history.restrict(
            filter_documents(documents_df, country, CATALOG_DOCUMENT), "pk"
        )
        .withColumn("members", read_payload("data", payload_schema))
        .selectExpr(
            "pk AS listing_id",
            "members.updatedAt AS document_time",
            "members.state_type AS document_state",
            "members.price_amounts_sale AS document_price",
            "members.category AS document_category",
        )
    )
    return _compare_with_documents(
        _extract_source_fields(history, state_map), published_df, CATALOG_FIELDS
    )


def _extract_source_fields(history: History, state_map: StateMap) -> DataFrame:
    segment_columns = {
        STATE: ["data"],
        PRICE: ["data"],
        ATTRIBUTES: ["data", "category"],
    }
    segment_columns[METADATA] = ["client_id"]
    listings_df = history.assembled_with_times(segment_columns).filter(
        "metadata IS NOT NULL"
    )
    parsed_df = with_payload_state(listings_df, "state.data").withColumns(
        {
            "source_state": state_map.mapped("payload_state"),
            "priced": read_payload("price.data", {"amounts.sale": BIGINT}),
            "described": read_payload(
                "if(attributes.category IS NULL, attributes.data, NULL)",
                {"category": TEXT},
            ),
        }
    )
    return parsed_df.selectExpr(
        "listing_id",
        "updated_at AS source_time",
        "source_state",
        "cast(priced.amounts_sale AS string) AS source_price",
        "coalesce(attributes.category, described.category) AS source_category",
    )


def field_mismatch_metrics(fields: FieldPairs) -> dict[str, str]:
    """Return the SQL aggregates that `mismatches_by_field` needs for a comparison on `fields`."""
    field_groups = {
        **{name: {name: pair} for name, pair in fields.items()},
        "any": fields,
    }
    compared_sql = "verdict IN ('ok', 'mismatch')"
    conditions = {"compared": "true"}
    for name, group in field_groups.items():
        conditions[f"{name}_differing"] = _any_mismatch_sql(group)
        conditions[f"{name}_with_nulls"] = _any_mismatch_sql(group, nulls_count=True)
    return {
        name: f"count_if({compared_sql} AND ({sql}))"
        for name, sql in conditions.items()
    }


def mismatches_by_field(metrics_df: DataFrame, fields: FieldPairs) -> DataFrame:
    """Unpivot the results of `field_mismatch_metrics` into one row per field, plus one for 'any'.

    Each row has the mismatch counts excluding and including one-sided nulls.
    """
    structs_sql = ", ".join(
        f"""struct('{name}' AS field, compared, {name}_differing AS differing,
                   {name}_with_nulls AS differing_with_nulls)"""
        for name in (*fields, "any")
    )
    return metrics_df.selectExpr(f"inline(array({structs_sql}))")


def _pad_missing_sections(df: DataFrame) -> DataFrame:
    """Add placeholder rows that don't affect any count, so that empty sections report zeros."""
    return union_by_name([df, listed(df.sparkSession, "section", SECTIONS)])


_PRESENCE_COUNTS = {
    "source_records": "count_if(verdict <> 'extra')",
    "destination_records": "count_if(verdict <> 'missing')",
    "migrated": "count_if(verdict IN ('ok', 'mismatch'))",
    "missing_count": "count_if(verdict = 'missing')",
    "images": "sum(document_images)",
}
_SUMMARY_COUNTS = _PRESENCE_COUNTS | {
    "field_mismatches": "count_if(verdict = 'mismatch')",
    "stale_records": "count_if(is_stale)",
}

# SQL aggregates over the media and catalog comparisons, used by `summary` and `mismatches_by_field`.
MEDIA_METRICS = _SUMMARY_COUNTS | field_mismatch_metrics(MEDIA_FIELDS)
CATALOG_METRICS = (
    _SUMMARY_COUNTS | field_mismatch_metrics(CATALOG_FIELDS) | {"images": "0"}
)


def _with_presence_rates(counts_df: DataFrame) -> DataFrame:
    """Add success and failure rates, plus the media-only `images` and `oversized` counts.

    Oversized media documents are never written, so they are inferred from the document shortfall.
    """
    shortfall_sql = "greatest(source_records - destination_records, 0)"
    return counts_df.withColumns(
        {
            "success_pct": percentage("migrated", "source_records"),
            "images": F.expr("if(section = 'media', coalesce(images, 0), NULL)"),
            "oversized": F.expr(f"if(section = 'media', {shortfall_sql}, NULL)"),
        }
    ).selectExpr("*", "cast(100 - success_pct AS decimal(5, 2)) AS failed_pct")


def summary(media_metrics_df: DataFrame, catalog_metrics_df: DataFrame) -> DataFrame:
    """Summarize the metrics of both comparisons as counts and rates per `section` and in 'total'.

    Section accuracy is relative to migrated listings; total accuracy, to all source listings.
    """
    section_dfs = [
        media_metrics_df.selectExpr("'media' AS section", *_SUMMARY_COUNTS),
        catalog_metrics_df.selectExpr("'catalog' AS section", *_SUMMARY_COUNTS),
    ]
    agg_exprs = (f"sum({name}) AS {name}" for name in _SUMMARY_COUNTS)
    counts_df = (
        _pad_missing_sections(union_by_name(section_dfs))
        .rollup("section")
        .agg(*map(F.expr, agg_exprs))
    )
    labeled_df = counts_df.withColumn("section", F.expr("coalesce(section, 'total')"))
    accuracy = percentage(
        "migrated - field_mismatches", "if(section = 'total', source_records, migrated)"
    )
    return _with_presence_rates(labeled_df).withColumn("accuracy_pct", accuracy)


def check_document_presence(
    history: History, documents_df: DataFrame, country: Country, sample_size: int = 10
) -> DataFrame:
    """Count listings with a document per section, and sample the lowest ids of those without one.

    No source payload is read, which makes this far cheaper than comparing fields.
    """
    expected_df = history.keys([MEDIA, METADATA]).selectExpr("*", "true AS expected")
    segment_sql = f"if(sk = '{MEDIA_DOCUMENT}', '{MEDIA}', '{METADATA}') AS segment"
    published_df = (
        history.restrict(documents_df.filter(country.has_document()), "pk")
        .filter(f"sk IN {MEDIA_DOCUMENT, CATALOG_DOCUMENT}")
        .withColumn(
            "document_images", image_count(f"if(sk = '{MEDIA_DOCUMENT}', data, NULL)")
        )
        .selectExpr(
            "pk AS listing_id", segment_sql, "document_images", "true AS published"
        )
    )
    comparison_df = expected_df.join(
        published_df, ["listing_id", "segment"], "full"
    ).selectExpr(
        f"if(segment = '{MEDIA}', 'media', 'catalog') AS section",
        "listing_id",
        "document_images",
        """CASE WHEN expected IS NULL THEN 'extra' WHEN published IS NULL THEN 'missing'
                ELSE 'ok' END AS verdict""",
    )
    # Spark applies the rank limit in each task before the shuffle, so no section is shuffled in full.
    row_number = F.row_number().over(
        Window.partitionBy("section").orderBy("listing_id")
    )
    samples_df = (
        comparison_df.filter("verdict = 'missing'")
        .withColumn("place", row_number)
        .filter(f"place <= {sample_size:d}")
        .selectExpr("section", "listing_id AS sampled")
    )
    count_exprs = (f"{agg_sql} AS {name}" for name, agg_sql in _PRESENCE_COUNTS.items())
    agg_exprs = (*count_exprs, "sort_array(collect_list(sampled)) AS missing_sample")
    combined_df = _pad_missing_sections(union_by_name([comparison_df, samples_df]))
    return _with_presence_rates(
        combined_df.groupBy("section").agg(*map(F.expr, agg_exprs))
    )
