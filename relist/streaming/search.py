"""Streaming jobs that keep search fields and tombstones in sync with the source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from relist.functions.payloads import BIGINT, TEXT, read_payload
from relist.functions.states import StateMap, with_payload_state
from relist.model import ATTRIBUTES, METADATA, PRICE, STATE, Country
from relist.operators.documents import LISTING_UPDATED, tombstones
from relist.operators.history import (
    History,
    filter_segments,
    segment_column_name,
    pivot_segment_aggs,
)
from relist.operators.keys import semi_join_ids
from relist.sources.folders import materialize
from relist.sources.keyed_table import DELETED, KeyedTable
from relist.streaming.feed import CHANGE_ORDER, ChangeFeed, get_latest_changes
from relist.tables import SEARCH, STRING, TIMESTAMP, TableSpec

# Maps each search field to its source segment.
_SEGMENT_BY_FIELD = {
    "state_type": STATE,
    "sale": PRICE,
    "category": ATTRIBUTES,
    "title_en": ATTRIBUTES,
}
_SEGMENTS = (METADATA, STATE, PRICE, ATTRIBUTES)
_FIELD_TYPES = {"listing_id": STRING, **dict.fromkeys(_SEGMENT_BY_FIELD, STRING)}

SEARCH_FIELDS = TableSpec(
    "search_fields",
    key=("listing_id",),
    columns={**_FIELD_TYPES, "last_changed_at": TIMESTAMP},
)
OPEN_TOMBSTONES = replace(SEARCH, name="open_tombstones")

_BASELINE = TableSpec(
    "baseline", key=("listing_id",), columns={**_FIELD_TYPES, "listed": BooleanType()}
)


def _with_search_fields(listings_df: DataFrame, state_map: StateMap) -> DataFrame:
    """Add the search fields to listings whose segments are pivoted into columns."""
    parsed_df = with_payload_state(listings_df, "state.data").withColumns(
        {
            "priced": read_payload(
                "price.data", {"amounts": {"sale": BIGINT, "sell": BIGINT}}
            ),
            "described": read_payload(
                "attributes.data", {"category": TEXT, "title.en": TEXT}
            ),
            "state_type": state_map.mapped("payload_state"),
        }
    )
    return parsed_df.selectExpr(
        "*",
        "cast(coalesce(priced.amounts.sale, priced.amounts.sell) AS string) AS sale",
        "described.*",
    )


def sync_search_fields(
    feed: ChangeFeed, history: History, fields_table: KeyedTable, state_map: StateMap
) -> StreamingQuery:
    """Maintain `SEARCH_FIELDS` for every changed listing that still has METADATA.

    A segment's latest change overrides its exported row. The export's search fields are extracted
    once into a baseline table in the checkpoint folder. Each batch reads only its listings' buckets.
    """
    buckets = fields_table.contents().buckets
    baseline = KeyedTable(
        feed.spark, _BASELINE, f"{feed.checkpoint}/baseline", buckets=buckets
    )
    if not baseline.is_written():
        exported_df = history.assembled(dict.fromkeys(_SEGMENTS, ["data"]))
        listings_df = exported_df.selectExpr("*", "metadata IS NOT NULL AS listed")
        baseline.replace(_with_search_fields(listings_df, state_map))

    def process_batch(batch_df: DataFrame) -> None:
        field_exprs = [
            f"if({segment_column_name(segment)} IS NULL, before.{name}, {name}) AS {name}"
            for name, segment in _SEGMENT_BY_FIELD.items()
        ]
        deleted_sql = (
            f"NOT coalesce(metadata.op <> 'REMOVE', before.listed, false) AS {DELETED}"
        )
        # Materialize so the size is known and a small batch filters the baseline without a shuffle.
        changed_df = materialize(batch_df).rows
        baseline_df = baseline.read_around(changed_df).selectExpr(
            "listing_id", "struct(*) AS before"
        )
        joined_df = _with_search_fields(changed_df, state_map).join(
            semi_join_ids(baseline_df, "listing_id", changed_df), "listing_id", "left"
        )
        fields_table.put(
            joined_df.selectExpr(
                "listing_id", *field_exprs, "last_changed_at", deleted_sql
            )
        )

    changes_df = feed.changes().withColumn(
        "data", F.expr("if(op = 'REMOVE', NULL, data)")
    )
    updates_df = changes_df.groupBy("listing_id").agg(
        *pivot_segment_aggs(dict.fromkeys(_SEGMENTS, ["op", "data"]), CHANGE_ORDER),
        F.expr("max(changed_at) AS last_changed_at"),
    )
    return feed.start(updates_df, process_batch)


def sync_tombstones(
    feed: ChangeFeed, table: KeyedTable, country: Country, status: str = LISTING_UPDATED
) -> StreamingQuery:
    """Maintain `OPEN_TOMBSTONES`: one per listing whose METADATA was removed and not recreated."""

    def process_batch(updates_df: DataFrame) -> None:
        flagged_df = updates_df.withColumn(DELETED, F.expr("op <> 'REMOVE'"))
        table.put(tombstones(flagged_df, country, F.col("changed_at"), status, DELETED))

    changes_df = filter_segments(feed.changes(), [METADATA])
    return feed.start(
        get_latest_changes(changes_df, ["op", "changed_at"]), process_batch
    )
