"""Streaming queries. Each processes the available change feed and returns its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relist.operators.keys import flag_existing
from relist.queries import rehearsal
from relist.queries.rehearsal import FLAT_COUNTRY
from relist.sources.folders import new_folder
from relist.sources.keyed_table import KeyedTable
from relist.streaming import catalog, monitoring, search
from relist.streaming.feed import ChangeFeed
from relist.tables import CATALOG, CHANGES, SEARCH, TableSpec


def _create_feed_and_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, seed_path: str | None = None
) -> tuple[ChangeFeed, KeyedTable]:
    output_dir = new_folder(spark, "stream")
    feed = ChangeFeed(
        spark,
        rehearsal.get_table_path(data_dir, CHANGES.name),
        f"{output_dir}/checkpoint",
    )
    return feed, KeyedTable(spark, spec, f"{output_dir}/{spec.name}", seed_path)


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the catalog from the change feed, handling late events, duplicates and deletes."""
    seed_path = rehearsal.get_table_path(data_dir, CATALOG.name)
    feed, table = _create_feed_and_table(
        spark, data_dir, catalog.SYNCED_CATALOG, seed_path
    )
    run = rehearsal.new_run(spark, data_dir)
    catalog.sync_catalog(feed, table, run.country, run.states).awaitTermination()
    return table.read().selectExpr(*CATALOG.key, "data", "state_type", "change_id")


def stream_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the search fields of every listing whose segments changed."""
    feed, table = _create_feed_and_table(spark, data_dir, search.SEARCH_FIELDS)
    run = rehearsal.new_run(spark, data_dir)
    search.sync_search_fields(feed, run.history, table, run.states).awaitTermination()
    return table.read()


def stream_search_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tombstones for listings that remain deleted, flagging those in the search table."""
    feed, table = _create_feed_and_table(spark, data_dir, search.OPEN_TOMBSTONES)
    search.sync_tombstones(feed, table, FLAT_COUNTRY).awaitTermination()
    search_df = rehearsal.read(spark, data_dir, SEARCH)
    return flag_existing(table.read(), search_df, SEARCH.key, "existed")


def stream_stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose catalog document is stale relative to the change feed."""
    feed, table = _create_feed_and_table(spark, data_dir, monitoring.STALE_DOCUMENTS)
    run = rehearsal.new_run(spark, data_dir)
    monitoring.track_stale_documents(
        feed, run.search, table, run.country
    ).awaitTermination()
    return table.read().drop("last_batch")


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly writes, deletes and late events per segment to find a quiet migration window."""
    feed, table = _create_feed_and_table(spark, data_dir, monitoring.CHANGE_RATES)
    monitoring.track_change_rates(feed, table).awaitTermination()
    return table.read().drop("last_batch")
