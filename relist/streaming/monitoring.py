"""Streaming jobs that monitor source change rates and stale search documents during a transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relist.model import CATALOG_DOCUMENT, CATALOG_SEGMENTS, Country
from relist.operators.documents import filter_documents
from relist.operators.history import filter_segments
from relist.operators.keys import semi_join_ids, join_skewed
from relist.sources.folders import materialize
from relist.sources.keyed_table import KeyedTable
from relist.streaming.feed import ChangeFeed, merge_running_totals
from relist.tables import LONG, STRING, STRING_ARRAY, TIMESTAMP, TableSpec

# A change is late if it reaches the feed more than this many minutes after its event time.
LATE_AFTER_MINUTES = 10

CHANGE_RATES = TableSpec(
    "change_rates",
    key=("hour_start", "segment"),
    columns={
        "hour_start": TIMESTAMP,
        "segment": STRING,
        **dict.fromkeys(("changes", "removes", "late_changes", "last_batch"), LONG),
    },
    kind=f"hex(unix_seconds(hour_start) div {30 * 24 * 3600})",
)

STALE_DOCUMENTS = TableSpec(
    "stale_documents",
    key=("listing_id",),
    columns={
        "listing_id": STRING,
        "document_version": LONG,
        "missed_changes": LONG,
        "first_missed_at": TIMESTAMP,
        "last_missed_at": TIMESTAMP,
        "segments": STRING_ARRAY,
        "last_batch": LONG,
    },
)


def track_change_rates(feed: ChangeFeed, rates_table: KeyedTable) -> StreamingQuery:
    """Start a stream that maintains `CHANGE_RATES` per UTC hour and segment.

    Redelivered changes are counted once, and late changes are assigned to their event-time hour.
    """
    hour_sql = (
        "timestamp_seconds(floor(unix_seconds(changed_at) / 3600) * 3600) AS hour_start"
    )
    delay_sql = "unix_micros(logged_at) - unix_micros(changed_at)"
    count_exprs = {
        "changes": "count(*)",
        "removes": "count_if(op = 'REMOVE')",
        "late_changes": f"count_if({delay_sql} > {LATE_AFTER_MINUTES * 60 * 10**6})",
    }
    merge_exprs = {
        name: f"coalesce(old.{name}, 0) + new.{name}" for name in count_exprs
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = (F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items())
        batch_totals_df = batch_df.groupBy(F.expr(hour_sql), "segment").agg(*aggregates)
        merge_running_totals(rates_table, batch_totals_df, batch_id, merge_exprs)

    return feed.start_once(feed.changes().drop("listing_id", "data"), process_batch)


def _is_stale_sql(version_col: str, changed_at_col: str) -> str:
    return f"({version_col} < cast(unix_micros({changed_at_col}) AS decimal(25, 0)) * 1000) IS NOT FALSE"


def track_stale_documents(
    feed: ChangeFeed,
    search_table: KeyedTable,
    stale_table: KeyedTable,
    country: Country,
) -> StreamingQuery:
    """Maintain `STALE_DOCUMENTS`: listings that changed after their catalog document was written.

    Each change is compared with the search table on arrival, and missed changes are added to their
    listing's totals. A listing is removed once it is republished after its last missed change.
    This is checked at startup and before each batch.
    """
    checked_snapshot = search_table.contents()

    def get_document_versions(search_df: DataFrame) -> DataFrame:
        return filter_documents(search_df, country, CATALOG_DOCUMENT).selectExpr(
            "pk", "version"
        )

    def delete_republished(search_df: DataFrame) -> None:
        if stale_table.is_written():
            versions_df = get_document_versions(search_df).withColumnRenamed(
                "pk", "listing_id"
            )
            tracked_df = stale_table.read_around(versions_df).join(
                versions_df, "listing_id"
            )
            stale_table.delete(
                tracked_df.filter(f"NOT ({_is_stale_sql('version', 'last_missed_at')})")
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal checked_snapshot
        if (
            current_snapshot := search_table.contents()
        ).number != checked_snapshot.number:
            delete_republished(current_snapshot.without(checked_snapshot).rows)
            checked_snapshot = current_snapshot
        keys_df = batch_df.selectExpr(
            "listing_id AS pk", f"'{CATALOG_DOCUMENT}' AS sk"
        ).distinct()
        keys_df = materialize(keys_df).rows
        versions_df = materialize(
            semi_join_ids(
                get_document_versions(search_table.read_around(keys_df)), "pk", keys_df
            )
        ).rows
        joined_df = join_skewed(
            batch_df, "listing_id", versions_df, salt="change_id", how="inner"
        )
        missed_by_listing = joined_df.filter(
            _is_stale_sql("version", "changed_at")
        ).groupBy("listing_id")
        batch_totals_df = missed_by_listing.agg(
            F.expr("max(version) AS document_version"),
            F.expr("count(*) AS missed_changes"),
            F.expr("min(changed_at) AS first_missed_at"),
            F.expr("max(changed_at) AS last_missed_at"),
            F.expr("sort_array(collect_set(segment)) AS segments"),
        )
        merge_exprs = {
            "document_version": "new.document_version",
            "missed_changes": "coalesce(old.missed_changes, 0) + new.missed_changes",
            "first_missed_at": "least(old.first_missed_at, new.first_missed_at)",
            "last_missed_at": "greatest(old.last_missed_at, new.last_missed_at)",
            "segments": "sort_array(array_union(coalesce(old.segments, array()), new.segments))",
        }
        merge_running_totals(stale_table, batch_totals_df, batch_id, merge_exprs)

    delete_republished(checked_snapshot.rows)
    changes_df = filter_segments(feed.changes(), CATALOG_SEGMENTS)
    return feed.start_once(changes_df.drop("op", "logged_at", "data"), process_batch)
