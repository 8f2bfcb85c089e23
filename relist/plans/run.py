"""What every job is given, a `Run`, and what it gives back, a `Result`."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import StrEnum
from functools import cached_property, wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relist import tables
from relist.functions.states import CATALOG_STATES, StateMap
from relist.model import Country
from relist.operators.history import History
from relist.operators.keys import (
    KeyLayout,
    semi_join_ids,
    fits_broadcast,
    key_bytes_sql,
)
from relist.operators.layouts import flatten_allowed, flatten_typed
from relist.operators.scopes import Scope, get_client_listings
from relist.sources.folders import Folder, materialize
from relist.sources.keyed_table import Change, KeyedTable
from relist.sources.reports import build_report_path

log = logging.getLogger("relist")

# Unless told otherwise, a new table gets a bucket for each this many bytes of input.
BUCKET_BYTES = 1024**3
MAX_BUCKETS = 1024


class MissingLocationError(ValueError):
    """A job needs a table that the run wasn't told about."""


def _location_field(description: str) -> Any:
    return field(default=None, metadata={"description": description})


@dataclass(frozen=True)
class Locations:
    """Where a run's tables are. A job needs only those that it touches."""

    source_listings: str | None = _location_field("Parquet segment rows of the country")
    source_references: str | None = _location_field(
        "Parquet lookup rows of the country"
    )
    state_map: str | None = _location_field(
        "Parquet renaming of states, in place of the built-in one"
    )
    catalog_table: str | None = _location_field("folder of the catalog")
    catalog_seed: str | None = _location_field(
        "Parquet rows that a new catalog starts from"
    )
    lookup_table: str | None = _location_field("folder of the shared lookup table")
    lookup_seed: str | None = _location_field(
        "Parquet rows that a new lookup table starts from"
    )
    search_table: str | None = _location_field("folder of the search table")
    search_seed: str | None = _location_field(
        "Parquet rows that a new search table starts from"
    )
    tombstone_table: str | None = _location_field(
        "folder of the tombstones; beside search by default"
    )
    report_dir: str | None = _location_field("folder for validation reports")

    def of(self, name: str) -> str:
        """The location of this name, which must have been given."""
        if not (location := getattr(self, name)):
            raise MissingLocationError(f"this job needs {name.upper()}")
        return location


@dataclass(frozen=True)
class Run:
    """One country, its tables and the time that goes into everything a job writes.

    Repeating a run with the same time leaves the same tables. `typed_source` says that the source
    is in the older layout, with struct payloads. `catalog_key` and `lookup_key` are the key columns
    of targets that declare their own. A table that the run creates gets `buckets` buckets, or as
    many as suit the size of its source and seed.
    """

    spark: SparkSession
    country: Country
    locations: Locations
    at: datetime = field(default_factory=lambda: datetime.now(UTC))
    typed_source: bool = False
    catalog_key: KeyLayout | None = None
    lookup_key: KeyLayout | None = None
    buckets: int | None = None

    @cached_property
    def history(self) -> History:
        """The source with all that it holds."""
        return self._source(flatten_typed)

    @cached_property
    def catalog_source(self) -> History:
        """The source as the catalog takes it: a typed one has only its allowed fields."""
        return self._source(flatten_allowed)

    @cached_property
    def references(self) -> DataFrame:
        return tables.REFERENCES.read(
            self.spark, self.locations.of("source_references")
        )

    @cached_property
    def states(self) -> StateMap:
        if not self.locations.state_map:
            return StateMap(CATALOG_STATES)
        return StateMap.from_table(
            tables.STATE_MAP.read(self.spark, self.locations.state_map)
        )

    @cached_property
    def catalog(self) -> KeyedTable:
        spec = tables.CATALOG.keyed_as(self.catalog_key)
        return self._target(spec, "catalog_table", self.locations.catalog_seed)

    @cached_property
    def lookup(self) -> KeyedTable:
        spec = tables.LOOKUP.keyed_as(self.lookup_key)
        return self._target(spec, "lookup_table", self.locations.lookup_seed)

    @cached_property
    def search(self) -> KeyedTable:
        return self._target(tables.SEARCH, "search_table", self.locations.search_seed)

    @cached_property
    def tombstones(self) -> KeyedTable:
        location = (
            self.locations.tombstone_table or f"{self.search.location}_tombstones"
        )
        return KeyedTable(self.spark, tables.TOMBSTONES, location)

    @property
    def time(self) -> Column:
        return F.timestamp_seconds(F.lit(int(self.at.timestamp())))

    def new_report(self, subject: str) -> str:
        return build_report_path(
            self.locations.of("report_dir"), subject, self.country, self.at
        )

    def select(self, scope: Scope) -> Selection:
        """Work out once which listings a scope covers."""
        if scope.is_everything:
            return Selection(None)
        if scope.is_by_clients:
            ids = get_client_listings(self.history, scope.client_ids)
        else:
            ids = scope.listing_ids.distinct()
        chosen = materialize(ids, {"bytes": key_bytes_sql(ids.columns)})
        is_short = fits_broadcast(chosen.metrics["bytes"])
        return Selection(
            chosen.rows, is_short, is_void=scope.is_by_clients and not chosen.count
        )

    def _source(self, flatten: Callable[[DataFrame], DataFrame]) -> History:
        path = self.locations.of("source_listings")
        if self.typed_source:
            return History(flatten(self.spark.read.parquet(path)))
        return History(tables.LISTINGS.read(self.spark, path))

    def _target(
        self, spec: tables.TableSpec, name: str, seed: str | None
    ) -> KeyedTable:
        table = KeyedTable(self.spark, spec, self.locations.of(name), seed)
        if table.is_written():
            return table
        inputs = filter(None, (seed, self.locations.source_listings))
        size = sum(Folder(self.spark, path).size() for path in inputs)
        buckets = self.buckets or min(size // BUCKET_BYTES + 1, MAX_BUCKETS)
        return KeyedTable(self.spark, spec, table.location, seed, buckets)


@dataclass(frozen=True)
class Selection:
    """The listings of a scope, None for all. It is void if its clients own no listing."""

    listings: DataFrame | None
    is_short: bool = False
    is_void: bool = False

    @property
    def join_side(self) -> DataFrame | None:
        """The listings, marked for broadcast if their list was measured to be short."""
        return F.broadcast(self.listings) if self.is_short else self.listings

    def of(self, history: History) -> History:
        """The history of the selected listings."""
        return history.only(self.join_side, self.is_short)

    def references(self, rows: DataFrame) -> DataFrame:
        """The reference rows that point to a selected listing."""
        if self.listings is None:
            return rows
        return semi_join_ids(
            rows, "listing_id", self.join_side, salt=None if self.is_short else "pk"
        )


class Outcome(StrEnum):
    MIGRATED = "migrated"
    LOADED = "loaded"
    PUBLISHED = "published"
    DELETED = "deleted"
    VALIDATED = "validated"
    # The two that write nothing: a guard said no, or there was nothing to work on.
    REFUSED = "refused"
    STOPPED = "stopped"


@dataclass(frozen=True)
class Result:
    """How a job ended, what it counted, and what it wrote, by table name."""

    outcome: Outcome
    counts: dict[str, Any] = field(default_factory=dict)
    changes: dict[str, Change] = field(default_factory=dict)
    details: DataFrame | None = None
    report: str | None = None

    def summary(self) -> dict[str, Any]:
        return {
            "outcome": self.outcome.value,
            "counts": self.counts,
            "report": self.report,
        }


def index_by_table(*changes: Change) -> dict[str, Change]:
    return {change.table.spec.name: change for change in changes}


_Arguments = ParamSpec("_Arguments")


def job(function: Callable[_Arguments, Result]) -> Callable[_Arguments, Result]:
    """Log the result of a job."""

    @wraps(function)
    def logged(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> Result:
        result = function(*args, **kwargs)
        level = logging.WARNING if result.outcome is Outcome.REFUSED else logging.INFO
        log.log(level, "%s: %s", function.__name__, result.summary())
        return result

    return logged
