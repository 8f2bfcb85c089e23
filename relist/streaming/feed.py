"""Helpers for streaming the change feed and applying it to target tables.

Streams either upsert values that don't depend on the table's existing rows, or update running
totals that record their last batch ID. Replaying a batch after a failure is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relist.operators.history import SEGMENT_KEY
from relist.operators.keys import get_latest_per_key
from relist.session import allow_duplicate_json_keys
from relist.sources.folders import Folder, materialize
from relist.sources.keyed_table import KeyedTable
from relist.tables import CHANGES, LONG, TableSpec

# Ordering columns that determine a key's latest change, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")

# Ranges of 2**26 change IDs (about 10 MB each) are assigned round-robin to 1,024 partitions.
_SEEN_IDS = TableSpec(
    "seen_ids",
    ("block",),
    {"block": LONG, "ids": LONG},
    kind="hex(shiftright(block, 20) & 1023)",
)


@dataclass(frozen=True)
class ChangeFeed:
    """A Parquet change feed and the checkpoint that tracks one stream's progress.

    Without a trigger `interval` such as "1 minute", the stream processes the available data and
    stops. `batch_bytes` splits a backlog into multiple batches without skipping any data.
    """

    spark: SparkSession
    path: str
    checkpoint: str
    interval: str | None = None
    batch_bytes: int = 16 * 1024**3

    def changes(self) -> DataFrame:
        allow_duplicate_json_keys(self.spark)
        path = self.path
        if Folder(self.spark, path).is_file():
            # File streams only accept directories and globs, so express a single file as a glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        reader = self.spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.schema(CHANGES.schema).parquet(path)

    def start(
        self, updates_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a stream that calls `process_batch` with each batch of new or updated rows."""
        return self._start(updates_df, lambda batch_df, _: process_batch(batch_df))

    def start_once(
        self, changes_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a stream that calls `process_batch` with deduplicated changes and the batch ID.

        Seen change IDs are stored in a range-partitioned bitmap with 64 IDs per row. IDs are
        sequential, so a batch touches few ranges however long the feed has run, and there is no
        cutoff for late data.
        """
        seen_ids = KeyedTable(self.spark, _SEEN_IDS, f"{self.checkpoint}/seen")

        def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            bitmap_exprs = (
                "shiftright(change_id, 6) AS block",
                "shiftleft(1L, int(change_id & 63)) bit",
            )
            distinct_df = materialize(
                batch_df.distinct().selectExpr("*", *bitmap_exprs)
            ).rows
            joined_df = distinct_df.join(
                seen_ids.read_around(distinct_df), "block", "left"
            ).fillna({"ids": 0})
            process_batch(
                joined_df.filter("ids & bit = 0").select(*batch_df.columns), batch_id
            )
            seen_ids.put(
                joined_df.groupBy("block").agg(F.expr("bit_or(ids | bit) AS ids"))
            )

        return self._start(changes_df, deduplicate_and_process)

    def _start(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.checkpoint}/stream")
            .trigger(**trigger)
            .start()
        )


def merge_running_totals(
    table: KeyedTable,
    batch_totals_df: DataFrame,
    batch_id: int,
    merge_exprs: Mapping[str, str],
) -> None:
    """Merge a batch's aggregates, one row per key, into a table of running totals.

    `merge_exprs` maps each total to SQL combining its nullable `old` value with the `new` one.
    Rows record their `last_batch`, so a replayed batch skips them. Batch 0 overwrites the table.
    """
    batch_totals_df = batch_totals_df.withColumn(
        "last_batch", F.lit(batch_id).cast("bigint")
    )
    if batch_id == 0:
        table.replace(batch_totals_df)
        return
    new_df = materialize(batch_totals_df).rows.alias("new")
    old_df = (
        table.read_around(new_df)
        .join(new_df.select(*table.key), table.key, "left_semi")
        .alias("old")
    )
    pending_df = new_df.join(old_df, table.key, "left").filter(
        "NOT old.last_batch <=> new.last_batch"
    )
    total_exprs = (f"{sql} AS {name}" for name, sql in merge_exprs.items())
    table.put(pending_df.selectExpr(*table.key, *total_exprs, "new.last_batch"))


def get_latest_changes(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and `columns` of the latest change for each (listing_id, segment).

    No watermark is used because late changes must never be dropped. State holds one row per changed
    key, so it grows with the table size rather than the length of the feed.
    """
    return get_latest_per_key(changes_df, SEGMENT_KEY, CHANGE_ORDER, columns)
