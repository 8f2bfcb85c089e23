"""A partitioned Parquet target table that supports upserts and deletes by key.

Changes are copy-on-write: each one writes its rows to a new folder, copies the unchanged rows of
the affected partitions, and then commits the new folders. Other partitions are neither read nor
written, and reading the table is a plain scan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.operators.keys import (
    InvalidKeyError,
    fits_broadcast,
    flag_existing,
    key_bytes_sql,
    require_key_columns,
)
from relist.session import clone_session
from relist.sources.folders import Folder, MaterializedRows, materialize, write_new
from relist.sources.switch import VersionedStore
from relist.tables import TableSpec

# Boolean flag columns in a change: DELETED deletes the row's key, and HELD skips the row.
DELETED, HELD = "_deleted", "_held"

# Partitions are named COUNTRY-KIND-BUCKET and stored under _fate=put/_part=NAME.
_FATE, _PART = "_fate", "_part"

# Let each task keep one writer open per country and kind to avoid sorting by partition.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_kind_and_bucket(partition: str) -> str:
    return partition.partition("-")[2]


@dataclass(frozen=True)
class TableSnapshot:
    """A table as of one commit. `folders` is None while the table still reads from its seed."""

    table: KeyedTable
    number: int
    buckets: int
    folders: Sequence[str] | None

    @cached_property
    def rows(self) -> DataFrame:
        return self._read(self.table.spark)

    def rows_to_copy(self) -> DataFrame:
        """Return `rows` for copying, skipping the sort on write for a single-bucket seed."""
        if self.folders is None and self.buckets == 1:
            return self._read(clone_session(self.table.spark, _UNSORTED_WRITES))
        return self.rows

    def partition_of(self, rows: DataFrame) -> Column:
        """Build the partition name column. The country is empty if it can't be derived."""
        spec = self.table.spec
        country = (
            spec.country if spec.country_in_key or "country" in rows.columns else "''"
        )
        bucket = f"pmod(xxhash64({spec.key[0]}), {self.buckets})"
        return F.expr(
            f"concat_ws('-', nvl({country}, ''), nvl({spec.kind}, ''), {bucket})"
        )

    def partitions_among(self, rows: DataFrame) -> set[str]:
        """Collect the rows' distinct partition names, a small set on the order of the folder count."""
        return {
            name
            for (name,) in rows.select(self.partition_of(rows)).distinct().collect()
        }

    def only(self, partitions: Collection[str]) -> TableSnapshot:
        """Prune the snapshot to `partitions`. A seed is unpartitioned and is returned unchanged."""
        selected = self.folders and [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]
        return self if selected == self.folders else replace(self, folders=selected)

    def in_any_country(self, partitions: Iterable[str]) -> set[str]:
        """Return the existing partitions that match `partitions` on kind and bucket."""
        kind_buckets = set(map(_parse_kind_and_bucket, partitions))
        existing = map(_parse_partition_value, self.folders or ())
        return {
            name for name in existing if _parse_kind_and_bucket(name) in kind_buckets
        }

    def without(self, other: TableSnapshot) -> TableSnapshot:
        """Return a snapshot that excludes the folders in `other`."""
        return replace(
            self, folders=sorted({*(self.folders or ())} - {*(other.folders or ())})
        )

    def _read(self, spark: SparkSession) -> DataFrame:
        spec = self.table.spec
        if self.folders is None:
            return spec.aligned(spec.read(spark, self.table.seed))
        paths = [f"{self.table.location}/{folder}" for folder in self.folders]
        return spec.read(spark, *paths) if paths else spec.empty(spark)


@dataclass(frozen=True)
class Change(MaterializedRows):
    """A staged change, with its `folders` by row action and the `key_sets` to replace or delete."""

    base: TableSnapshot
    folders: Mapping[str, Sequence[str]]
    key_sets: Sequence[DataFrame]
    partitions: Collection[str]

    def commit(self) -> Change:
        """Commit the change. This is a no-op if it has no upserts or deletes."""
        if self.partitions:
            self.table.commit(self)
        return self

    @property
    def table(self) -> KeyedTable:
        return self.base.table

    @property
    def before(self) -> DataFrame:
        return self.base.rows

    @property
    def puts(self) -> DataFrame:
        return self.rows.filter(f"{_row_action_sql(self.rows)} = 'put'").drop(
            DELETED, HELD
        )

    def with_replaced(self) -> DataFrame:
        """Return the upserted rows with a `replaced` flag for keys that already existed."""
        return flag_existing(self.puts, self.before, self.table.key, "replaced")

    def table_with_actions(self) -> DataFrame:
        """Return the full current table with this change's `action`: inserted, replaced or kept."""
        actions_df = self.with_replaced().selectExpr(
            *self.table.key, "if(replaced, 'replaced', 'inserted') AS action"
        )
        joined_df = self.table.read().join(
            actions_df.hint("merge"), self.table.key, "left"
        )
        return joined_df.fillna({"action": "kept"})


def _row_action_sql(rows: DataFrame) -> str:
    """Build the SQL expression for each row's action: put, deleted or held."""
    sql = "'put'"
    for flag in (DELETED, HELD):
        sql = (
            f"if({flag}, '{flag.lstrip('_')}', {sql})" if flag in rows.columns else sql
        )
    return sql


class KeyedTable:
    """A versioned table at `location` that supports upserts and deletes by key.

    Before the first commit, reads return the Parquet data at `seed`, or no rows without a seed. The
    first change writes a partitioned copy of the seed, after which the seed is no longer needed.

    Each country and kind is split into `buckets` by the hash key, so a small change rewrites only
    a small part of it. The bucket count is fixed by the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        location: str,
        seed: str | None = None,
        buckets: int = 1,
    ) -> None:
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self.spark = spark
        self.spec = spec
        self.seed = seed
        self.key = list(spec.key)
        self._switch = VersionedStore(spark, location)
        self._first_buckets = buckets
        self.location = self._switch.location

    def contents(self) -> TableSnapshot:
        """Return the current snapshot, which is isolated from later commits."""
        version, marker = self._switch.current()
        if not marker:
            return TableSnapshot(
                self, version, self._first_buckets, None if self.seed else []
            )
        if marker["key"] != self.key:
            raise InvalidKeyError(
                f"{self.location} is keyed by {', '.join(marker['key'])}"
            )
        return TableSnapshot(self, version, marker["buckets"], marker["folders"])

    def read(self) -> DataFrame:
        return self.contents().rows

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that could contain `keys`."""
        snapshot = self.contents()
        if not snapshot.folders:
            return snapshot.rows
        return snapshot.only(
            snapshot.in_any_country(snapshot.partitions_among(keys))
        ).rows

    def is_written(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.contents().number > 0

    def put(self, rows: DataFrame, carry: Sequence[str] = ()) -> Change:
        """Upsert rows, fully replacing any existing row with the same key. See `stage`."""
        return self.stage(rows, carry=carry).commit()

    def delete(self, rows: DataFrame, carry: Sequence[str] = ()) -> Change:
        """Delete the table rows whose keys appear in `rows`."""
        key_cols = self.spec.filled_from or self.key
        return self.put(rows.selectExpr(*key_cols, *carry, f"true AS {DELETED}"), carry)

    def delete_where(self, condition: Column) -> int:
        """Delete the rows matching `condition` and return the number deleted.

        Fully deleted partitions are dropped without a rewrite, so deleting a country writes no data.
        """
        base = self.contents()
        matched_df = base.rows.filter(condition)
        if delete_counts := dict(
            matched_df.groupBy(base.partition_of(matched_df)).count().collect()
        ):
            affected = base.only(delete_counts)
            keep_condition = ~condition.eqNullSafe(True)
            to_rewrite = affected
            if affected.folders:
                to_rewrite = affected.only(
                    affected.partitions_among(affected.rows.filter(keep_condition))
                )
            self._publish(
                base,
                affected,
                self._copy(
                    to_rewrite, to_rewrite.rows_to_copy().filter(keep_condition)
                ),
            )
        return sum(delete_counts.values())

    def replace(
        self, rows: DataFrame, tally: Mapping[str, str] | None = None
    ) -> Change:
        """Overwrite the table with `rows`, conformed to the declared schema."""
        change = self.stage(self.spec.conform(rows), tally=tally)
        self._publish(change.base, change.base, change.folders["put"])
        return change

    def stage(
        self,
        rows: DataFrame,
        clearing: DataFrame | None = None,
        tally: Mapping[str, str] | None = None,
        carry: Sequence[str] = (),
    ) -> Change:
        """Write a change and validate its keys and columns without committing it.

        `rows` must have one row per key, and missing columns become null. Rows flagged `_deleted`
        delete their key, and rows flagged `_held` are skipped. Keys in `clearing` are deleted
        unless they are also upserted. `tally` maps metric names to SQL aggregates over `rows`.
        `carry` lists passthrough columns that are readable from the change but not from the table.
        """
        rows = self.spec.aligned(rows)
        require_key_columns(rows, self.key)
        self.spec.require_declared(rows, ignoring=[*carry, DELETED, HELD])
        base = self.contents()
        size_metric = {"_size": key_bytes_sql(self.key)}
        null_metrics = {
            f"_null_{name}": f"count_if({name} IS NULL)" for name in self.key
        }
        staged, folders = self._write(
            base, rows, {**(tally or {}), **null_metrics, **size_metric}
        )
        if null_cols := [
            name for name in self.key if staged.metrics.pop(f"_null_{name}")
        ]:
            raise InvalidKeyError(
                f"null key columns for {self.spec.name}: {', '.join(null_cols)}"
            )

        effective_df = staged.rows.filter(f"{_row_action_sql(rows)} <> 'held'")
        key_sets = [self._key_set(effective_df, staged.metrics.pop("_size"))]
        partitions = set(
            map(_parse_partition_value, [*folders["put"], *folders["deleted"]])
        )
        if clearing is not None:
            delete_keys = clearing.select(
                *self.key, base.partition_of(clearing).alias(_PART)
            )
            delete_keys = materialize(
                delete_keys, {**size_metric, _PART: f"collect_set({_PART})"}
            )
            key_sets.append(
                self._key_set(delete_keys.rows, delete_keys.metrics["_size"])
            )
            partitions.update(delete_keys.metrics[_PART])
        return Change(
            staged.rows,
            staged.count,
            staged.metrics,
            base,
            folders,
            key_sets,
            partitions,
        )

    def commit(self, change: Change) -> None:
        """Copy the unchanged rows of the affected partitions and commit them with the change."""
        base = change.base
        partitions = set(change.partitions)
        other_country_partitions = (
            set()
            if self.spec.country_in_key
            else base.in_any_country(partitions) - partitions
        )
        for keys_df in change.key_sets if other_country_partitions else ():
            matched_df = base.only(other_country_partitions).rows.join(
                keys_df, self.key, "left_semi"
            )
            partitions |= base.partitions_among(matched_df)
        affected = base.only(partitions)
        unchanged_df = affected.rows_to_copy()
        for keys_df in change.key_sets:
            unchanged_df = unchanged_df.join(keys_df, self.key, "left_anti")
        self._publish(
            base,
            affected,
            [*change.folders["put"], *self._copy(affected, unchanged_df)],
        )

    def superseded(self) -> list[str]:
        """List unreferenced folders for retention cleanup. Call only while no job is running."""
        all_folders = Folder(self.spark, self.location).names("versions/*/*=*/*=*")
        unreferenced = set(all_folders).difference(self.contents().folders or ())
        return [f"{self.location}/{folder}" for folder in sorted(unreferenced)]

    def _key_set(self, rows: DataFrame, size: int) -> DataFrame:
        return rows.select(*self.key).hint(
            "broadcast" if fits_broadcast(size) else "merge"
        )

    def _copy(self, source: TableSnapshot, rows: DataFrame) -> Sequence[str]:
        if source.folders == []:
            return []
        return self._write(source, rows, {})[1]["put"]

    def _write(
        self, base: TableSnapshot, rows: DataFrame, metrics: Mapping[str, str]
    ) -> tuple[MaterializedRows, dict[str, list[str]]]:
        """Write rows to a new folder; return the materialized rows and subfolders by row action."""
        output_df = rows.withColumns(
            {_FATE: F.expr(_row_action_sql(rows)), _PART: base.partition_of(rows)}
        )
        if base.buckets > 1:
            # Rebalance to avoid small files from every task writing to every partition.
            output_df = output_df.hint("rebalance", _PART)
        folder = self._switch.new_folder()
        root = Folder(self.spark, self.location)
        written = write_new(
            output_df, f"{self.location}/{folder}", metrics, [_FATE, _PART]
        )
        actions = ("put", "deleted")
        return written, {
            action: list(root.names(f"{folder}/{_FATE}={action}/*=*"))
            for action in actions
        }

    def _publish(
        self, base: TableSnapshot, removed: TableSnapshot, added: Sequence[str]
    ) -> None:
        folders = [*base.without(removed).folders, *added]
        marker = {"key": self.key, "buckets": base.buckets, "folders": folders}
        self._switch.advance(base.number, marker)
