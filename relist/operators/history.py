"""The source's write history and the aggregations that derive each listing's current state.

A looping feed can skew the data heavily toward one listing. Every aggregation here does a partial
aggregation before its first shuffle, so a hot listing costs one row per task and segment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relist.functions.times import row_timestamp
from relist.model import METADATA, segment_name
from relist.operators.keys import semi_join_ids, latest_struct_agg, union_by_name

SEGMENT_KEY = ["listing_id", "segment"]

_TIMESTAMP_COLUMNS = ("updated_at", "created_at")

# Listing-level fields, each taken from the first segment with a non-null value.
BASE_FIELDS = (
    "client_id",
    "location_id",
    "reference",
    "created_at",
    "version",
    "first_published_at",
    "published_at",
)


def filter_segments(rows: DataFrame, segments: Sequence[str] | None) -> DataFrame:
    """Filter rows to the given segments, or return all rows if `segments` is None."""
    return rows if segments is None else rows.filter(F.expr("segment").isin(*segments))


def segment_data_sql(segment: str) -> str:
    """Return SQL that yields `data` for one segment and null for the rest, to skip parsing them."""
    return f"if(segment = '{segment}', data, NULL)"


def segment_column_name(segment: str) -> str:
    """The column that holds a segment in an assembled listing: 'price' for 'SEGMENT#PRICE'."""
    return segment_name(segment).lower()


def pivot_segment_aggs(
    segment_columns: Mapping[str, Sequence[str]], order_by: Sequence[str]
) -> list[Column]:
    """Build aggregates that pivot each segment's latest row by `order_by` into a struct column.

    Each struct holds the requested columns, is named by `segment_column_name`, and is null if the
    listing lacks the segment.
    """
    return [
        F.expr(f"""max_by(
                struct({", ".join(columns)}),
                if(segment = '{segment}', struct({", ".join(order_by)}), NULL)
            ) AS {segment_column_name(segment)}""")
        for segment, columns in segment_columns.items()
    ]


@dataclass(frozen=True)
class History:
    """Segment rows with all their versions and duplicates, optionally filtered by listing ID.

    The *current row* of a listing's segment is the greatest by `order`: the latest row timestamp
    (nulls count as oldest), then the highest version. `mostly_current` is a hint that few rows are
    superseded. It affects the query plan only, never the result.
    """

    rows: DataFrame
    order: tuple[str, ...] = ("row_time", "version")
    listing_ids: DataFrame | None = None
    list_is_short: bool = False
    mostly_current: bool = False

    def only(self, listing_ids: DataFrame | None, is_short: bool = False) -> History:
        """Return the history scoped to `listing_ids`, or to all listings if None.

        A short (broadcast) ID list filters rows during the scan. A longer list is joined after
        each aggregation, where the data is no longer skewed.
        """
        return replace(self, listing_ids=listing_ids, list_is_short=is_short)

    def restrict(
        self, rows: DataFrame, id_column: str = "listing_id", salt: str | None = None
    ) -> DataFrame:
        """Filter any DataFrame to the listings this history is scoped to.

        If the ID list is long, `salt` spreads the rows of a hot listing across partitions.
        """
        if self.listing_ids is None:
            return rows
        return semi_join_ids(
            rows, id_column, self.listing_ids, salt=None if self.list_is_short else salt
        )

    def writes(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Return the raw rows without deduplication."""
        rows = filter_segments(self.rows, segments)
        if self.listing_ids is None or self.list_is_short:
            return self.restrict(rows)
        # Duplicate rows differ only in their input partition, so include it in the salt.
        with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
        return self.restrict(with_partition_id, salt="version, _origin").drop("_origin")

    def keys(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Return each distinct (listing_id, segment) with its row count as `source_rows`."""
        return self._reduced(segments, SEGMENT_KEY, F.expr("count(*) AS source_rows"))

    def listings(self) -> DataFrame:
        """Return the distinct listing IDs."""
        return self._reduced(None, ["listing_id"], F.expr("count(*)")).select(
            "listing_id"
        )

    def current(
        self, columns: Sequence[str], segments: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the key and `columns` of the current rows; `columns` may include `row_time`."""
        aggregated = self._reduced(
            segments, SEGMENT_KEY, latest_struct_agg(columns, self.order)
        )
        return aggregated.selectExpr(*SEGMENT_KEY, "last.*")

    def current_with_versions(self, columns: Sequence[str]) -> DataFrame:
        """Like `current`, with each key's distinct version count as `versions`.

        Versions are tracked in 64-bit bitmasks, so no task holds a set of them. The bitmask for
        versions 0 to 63 is aggregated along with the current row. All others are counted from a
        scan of the key columns alone, so that `columns` are shuffled only once.
        """
        in_first_mask = "version BETWEEN 0 AND 63"
        version_bit = "shiftleft(1L, int(version & 63))"
        other_version_counts = (
            self.rows.filter(f"NOT ({in_first_mask})")
            .groupBy(*SEGMENT_KEY, F.expr("shiftright(version, 6)"))
            .agg(F.expr(f"bit_count(bit_or({version_bit})) AS others"))
            .groupBy(*SEGMENT_KEY)
            .agg(F.expr("sum(others) AS others"))
        )
        # Count rows have a null timestamp and version, so they are never selected as current.
        rows = union_by_name([self.rows, other_version_counts])
        first_mask_count = (
            f"bit_count(bit_or(if({in_first_mask}, {version_bit}, NULL)))"
        )
        aggregated = replace(self, rows=rows)._reduced(
            None,
            SEGMENT_KEY,
            latest_struct_agg(columns, self.order),
            F.expr(
                f"coalesce({first_mask_count} + sum(others), {first_mask_count}, sum(others)) AS versions"
            ),
        )
        return aggregated.selectExpr(*SEGMENT_KEY, "last.*", "versions")

    def current_of(self, segment: str, *columns: str) -> DataFrame:
        """Return listing_id and `columns` of one segment's current rows, partitioned by listing."""
        aggregated = self._reduced(
            [segment], ["listing_id"], latest_struct_agg(columns, self.order)
        )
        return aggregated.selectExpr("listing_id", "last.*")

    def owners(self) -> DataFrame:
        """Return listing_id and client_id of each current METADATA row, ignoring former owners."""
        return self.current_of(METADATA, "client_id")

    def assembled(
        self, segment_columns: Mapping[str, Sequence[str]], every_listing: bool = False
    ) -> DataFrame:
        """Pivot the requested columns of the current rows into one row per listing.

        Uses a single shuffle instead of a join per segment. Listings with none of the requested
        segments are included only if `every_listing` is set.
        """
        segments = None if every_listing else list(segment_columns)
        return self._reduced(
            segments, ["listing_id"], *pivot_segment_aggs(segment_columns, self.order)
        )

    def assembled_with_times(
        self, segment_columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Like `assembled`, with the updated_at and created_at of the listing's `base_fields`.

        Unless `mostly_current` is set, the source is scanned once and deduplicated per segment.
        Segments that were not requested contribute only their timestamps.
        """
        if self.mostly_current and segment_columns:
            return self._assembled_directly(segment_columns)
        columns = sorted(
            {name for names in segment_columns.values() for name in names}.difference(
                _TIMESTAMP_COLUMNS
            )
        )
        is_requested = F.col("segment").isin(list(segment_columns))
        pruned = self.rows.withColumns(
            {name: F.when(is_requested, F.col(name)) for name in columns}
        )
        current = replace(self, rows=pruned).current([*columns, *_TIMESTAMP_COLUMNS])
        return current.groupBy("listing_id").agg(
            *pivot_segment_aggs(segment_columns, ["segment"]),
            F.expr("max(updated_at) AS updated_at"),
            F.expr("min(created_at) AS created_at"),
        )

    def base_fields(self, fields: Sequence[str] = BASE_FIELDS) -> DataFrame:
        """Aggregate the current rows of all segments into one row per listing.

        `updated_at` is the lexicographic maximum. Each of `fields` takes its first non-null value,
        ordering rows by `created_at` (nulls last) and then by segment.
        """
        current = self.current(sorted({"updated_at", "created_at", *fields}))
        sort_key = "struct(created_at IS NULL, created_at, segment)"
        first_non_null_exprs = [
            f"min_by({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}"
            for name in fields
        ]
        aggregates = map(
            F.expr, ["max(updated_at) AS updated_at", *first_non_null_exprs]
        )
        return current.groupBy("listing_id").agg(*aggregates)

    def _assembled_directly(
        self, segment_columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Compute `assembled_with_times` when deduplicating first would only add a payload shuffle.

        Requested segments are shuffled once. Timestamps of other segments come from a narrow scan.
        """
        is_requested = F.col("segment").isin(list(segment_columns))
        other_segments = replace(
            self, rows=self.rows.filter(~is_requested | F.isnull("segment"))
        ).current(_TIMESTAMP_COLUMNS)
        other_timestamps = other_segments.selectExpr(
            "listing_id", *(f"{name} AS other_{name}" for name in _TIMESTAMP_COLUMNS)
        )
        timestamp_exprs = [f"{name} AS own_{name}" for name in _TIMESTAMP_COLUMNS]
        columns_with_timestamps = {
            segment: [*columns, *timestamp_exprs]
            for segment, columns in segment_columns.items()
        }
        listings = replace(
            self, rows=union_by_name([self.rows.filter(is_requested), other_timestamps])
        )._reduced(
            None,
            ["listing_id"],
            *pivot_segment_aggs(columns_with_timestamps, self.order),
            F.expr("max(other_updated_at) AS updated_at"),
            F.expr("min(other_created_at) AS created_at"),
        )
        struct_names = [segment_column_name(segment) for segment in segment_columns]
        latest = F.greatest(
            "updated_at", *(f"{name}.own_updated_at" for name in struct_names)
        )
        earliest = F.least(
            "created_at", *(f"{name}.own_created_at" for name in struct_names)
        )
        pruned_structs = {
            name: F.col(name).dropFields("own_updated_at", "own_created_at")
            for name in struct_names
        }
        return listings.withColumns(
            {**pruned_structs, "updated_at": latest, "created_at": earliest}
        )

    def _reduced(
        self,
        segments: Sequence[str] | None,
        group_by: Sequence[str | Column],
        *aggregates: Column,
    ) -> DataFrame:
        rows = (
            self.writes(segments)
            if self.list_is_short
            else filter_segments(self.rows, segments)
        )
        aggregated = (
            rows.withColumn("row_time", row_timestamp())
            .groupBy(*group_by)
            .agg(*aggregates)
        )
        return aggregated if self.list_is_short else self.restrict(aggregated)
