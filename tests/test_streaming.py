"""Streams produce the same tables regardless of batching, redelivery or restarts."""

import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from relist.operators.scopes import Scope
from relist.queries import rehearsal, streams_sql
from relist.sources import keyed_table
from relist.sources.keyed_table import KeyedTable
from relist.streaming import catalog, monitoring, search
from relist.streaming.feed import ChangeFeed
from relist.tables import TableSpec
from tests.support import brute_force, made_up
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    rows_on_disk,
    run_duckdb_query,
    values,
)

# Thread-local Spark properties that identify the current streaming query and micro-batch.
BATCH_PROPERTIES = ("sql.streaming.queryId", "streaming.sql.batchId")

# Stream name -> (target table spec, function that starts the query, SQL for the expected rows).
STREAMS = {
    "catalog": (
        catalog.SYNCED_CATALOG,
        lambda feed, table, run: catalog.sync_catalog(
            feed, table, run.country, run.states
        ),
        streams_sql.SYNCED_CATALOG,
    ),
    "search_fields": (
        search.SEARCH_FIELDS,
        lambda feed, table, run: search.sync_search_fields(
            feed, run.history, table, run.states
        ),
        streams_sql.SYNCED_SEARCH_FIELDS,
    ),
    "tombstones": (
        search.OPEN_TOMBSTONES,
        lambda feed, table, run: search.sync_tombstones(feed, table, run.country),
        f"SELECT * EXCLUDE (existed) FROM ({streams_sql.OPEN_TOMBSTONES})",
    ),
    "stale_documents": (
        monitoring.STALE_DOCUMENTS,
        lambda feed, table, run: monitoring.track_stale_documents(
            feed, run.search, table, run.country
        ),
        streams_sql.STALE_DOCUMENTS,
    ),
    "change_rates": (
        monitoring.CHANGE_RATES,
        lambda feed, table, run: monitoring.track_change_rates(feed, table),
        streams_sql.CHANGE_RATES,
    ),
}


class CrashingTable(KeyedTable):
    """Simulates a crash after a batch is written to the table but before it is checkpointed."""

    def _publish(self, *args):
        super()._publish(*args)
        raise OSError("stopped for the test")


def follow_with_interruptions(spark, data_dir, work_dir, name):
    spec, start_query, _ = STREAMS[name]
    changes = brute_force.table(data_dir, "segment_changes")
    random.Random(name).shuffle(changes)
    chunk_size = len(changes) // 3
    run = rehearsal.new_run(spark, data_dir)
    feed = ChangeFeed(
        spark, f"{work_dir}/feed", f"{work_dir}/checkpoint", batch_bytes=1
    )
    seed = run.locations.catalog_seed if name == "catalog" else None
    crashing_table = CrashingTable(spark, spec, f"{work_dir}/table", seed, buckets=2)
    table = KeyedTable(spark, spec, f"{work_dir}/table", seed)

    def deliver_and_crash(name, file_changes):
        made_up.write_table(
            f"{feed.path}/{name}.parquet", "segment_changes", file_changes
        )
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start_query(feed, crashing_table, run).awaitTermination()

    deliver_and_crash(0, changes[:chunk_size])
    start_query(feed, table, run).awaitTermination()
    # The second file overlaps the other two, so changes are redelivered in later batches.
    deliver_and_crash(1, changes[chunk_size // 2 : -chunk_size // 2])
    made_up.write_table(
        f"{feed.path}/2.parquet", "segment_changes", changes[-chunk_size:]
    )
    query = start_query(feed, table, run)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    return table.read()


@pytest.fixture(scope="module")
def followed(spark, odd_dir, tmp_path_factory):
    with ThreadPoolExecutor() as pool:
        yield {
            name: pool.submit(
                follow_with_interruptions,
                spark,
                odd_dir,
                tmp_path_factory.mktemp(name),
                name,
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_order_batching_redelivery_and_crashes(
    followed, odd_dir, name
):
    columns, expected = run_duckdb_query(STREAMS[name][2], odd_dir)
    assert expected
    assert_same_rows(collect_rows(followed[name].result().select(*columns)), expected)


def test_late_and_duplicate_changes_are_counted_exactly_once(spark, tmp_path):
    minutes_per_year = 365 * 24 * 60
    recent = made_up.make_change_row(
        2**40, "A", "STATE", "REMOVE", delay=minutes_per_year
    )
    old = made_up.make_change_row(63, "A", "STATE")
    older = made_up.make_change_row(-(2**63), "A", "STATE")
    feed = ChangeFeed(spark, f"{tmp_path}/feed", f"{tmp_path}/checkpoint")
    rates_table = KeyedTable(spark, monitoring.CHANGE_RATES, f"{tmp_path}/rates")
    for file_index, changes in enumerate([[recent, old], [older, old, recent, older]]):
        made_up.write_table(
            f"{feed.path}/{file_index}.parquet", "segment_changes", changes
        )
        monitoring.track_change_rates(feed, rates_table).awaitTermination()
    assert values(rates_table.read(), "changes", "removes", "late_changes") == [
        (3, 1, 1)
    ]

    replay_feed = ChangeFeed(spark, feed.path, f"{tmp_path}/another-checkpoint")
    monitoring.track_change_rates(replay_feed, rates_table).awaitTermination()
    assert values(rates_table.read(), "changes") == [3]


def test_rows_read_and_written_per_batch_stay_bounded(
    spark, tables, tmp_path, monkeypatch
):
    """Run 20 batches, each with 64 changes to the same two of 400 listings."""
    listing_ids = [f"L{i}" for i in range(400)]
    data_dir = tables(
        listing_segments=[
            made_up.make_segment_row(listing_id, "METADATA")
            for listing_id in listing_ids
        ],
        catalog_segments=[
            made_up.make_catalog_row(f"AE#{listing_id}", "STATE")
            for listing_id in listing_ids
        ],
        search_documents=[
            made_up.make_document_row(listing_id) for listing_id in listing_ids
        ],
    )
    for batch_id in range(20):
        start_seq = batch_id << 25
        changes = [
            made_up.make_change_row(
                start_seq + i, listing_ids[i % 2], "STATE", minute=batch_id
            )
            for i in range(64)
        ]
        made_up.write_table(
            f"{tmp_path}/feed/{batch_id:02d}.parquet", "segment_changes", changes
        )
    run = replace(rehearsal.new_run(spark, data_dir), buckets=16)
    run.search.replace(run.search.read())

    io_rows_by_query = defaultdict(Counter)
    original_read = TableSpec.read
    original_write = keyed_table.write_new

    def record_io(row_count):
        query_id, batch_id = map(spark.sparkContext.getLocalProperty, BATCH_PROPERTIES)
        if batch_id:
            io_rows_by_query[query_id][int(batch_id)] += row_count

    def spy_read(spec, session, *paths):
        record_io(sum(map(rows_on_disk, paths)))
        return original_read(spec, session, *paths)

    def spy_write(*args):
        write_result = original_write(*args)
        record_io(write_result.count)
        return write_result

    monkeypatch.setattr(TableSpec, "read", spy_read)
    monkeypatch.setattr(keyed_table, "write_new", spy_write)
    queries = []
    for name in STREAMS.keys() - {"tombstones"}:
        spec, start_query, _ = STREAMS[name]
        seed = run.locations.catalog_seed if name == "catalog" else None
        feed = ChangeFeed(
            spark, f"{tmp_path}/feed", f"{tmp_path}/{name}/checkpoint", batch_bytes=1
        )
        table = KeyedTable(spark, spec, f"{tmp_path}/{name}/table", seed, run.buckets)
        queries.append(start_query(feed, table, run))
    for query in queries:
        query.awaitTermination()
        rows_per_batch = [
            io_rows_by_query[query.id][batch_id] for batch_id in range(20)
        ]
        # The upper bound allows for reading and writing two buckets per batch.
        assert (
            0
            < max(rows_per_batch[10:])
            <= max(rows_per_batch[1:10])
            <= 2 * 2 * len(listing_ids) / run.buckets
        )
