"""Timestamp helpers, independent of the session time zone. Most stored times are ISO 8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts dates and timestamps without a time zone, which are ambiguous.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def parse_iso_timestamp(text: str) -> Column:
    """Parse `text` (a column name or SQL) as ISO 8601 with a UTC offset; null if invalid."""
    return F.expr(
        f"if({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp), NULL)"
    )


def row_timestamp() -> Column:
    """Return a segment row's write time: `updated_at`, or `created_at` if that is null.

    A malformed `updated_at` yields null rather than falling back to `created_at`.
    """
    return parse_iso_timestamp("coalesce(updated_at, created_at)")


def format_utc_timestamp(timestamp: Column) -> Column:
    """A timestamp cut to seconds, like 2025-07-01T00:00:00Z."""
    # Unlike date_format, to_csv accepts the time zone as an option.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}
    return F.when(F.isnotnull(timestamp), F.to_csv(F.struct(timestamp), options))


def to_epoch_nanos(timestamp: Column) -> Column:
    """Truncate a timestamp to seconds and convert it to epoch nanoseconds; null on overflow."""
    return F.try_multiply(F.unix_seconds(timestamp), F.lit(1_000_000_000))
