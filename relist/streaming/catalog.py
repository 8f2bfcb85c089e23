"""Streaming job that keeps the catalog in sync with the source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from relist.functions.states import StateMap, with_payload_state
from relist.model import CATALOG_SEGMENTS, STATE, Country
from relist.operators.history import segment_data_sql, filter_segments
from relist.sources.keyed_table import DELETED, KeyedTable
from relist.streaming.feed import ChangeFeed, get_latest_changes
from relist.tables import CATALOG, LONG

# The catalog plus each row's source change_id, which is null for rows loaded by a batch transfer.
SYNCED_CATALOG = replace(CATALOG, columns={**CATALOG.columns, "change_id": LONG})


def sync_catalog(
    feed: ChangeFeed, catalog: KeyedTable, country: Country, state_map: StateMap
) -> StreamingQuery:
    """Start a stream that applies the latest change for each key to a `SYNCED_CATALOG` table.

    Deletes are kept in state like any other change, so an older, late write can't restore the row.
    """

    def process_batch(updates_df: DataFrame) -> None:
        parsed_df = with_payload_state(updates_df, segment_data_sql(STATE))
        derived_cols = {
            "catalog_id": country.prefixed("listing_id"),
            "state_type": state_map.mapped("payload_state"),
        }
        catalog.put(
            parsed_df.withColumns(derived_cols).selectExpr(
                *CATALOG.key,
                "data",
                "state_type",
                "change_id",
                f"op = 'REMOVE' AS {DELETED}",
            )
        )

    changes_df = filter_segments(feed.changes(), CATALOG_SEGMENTS)
    return feed.start(
        get_latest_changes(changes_df, ["op", "data", "change_id"]), process_batch
    )
