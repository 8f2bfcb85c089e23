"""Helpers for accessing shared cluster storage and materializing intermediate results."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path, which may be a glob."""
        statuses = self._files.globStatus(self._path) or ()
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield relative paths matching a glob pattern, or nothing if the folder doesn't exist."""
        depth = pattern.count("/") + 1
        for status in self._files.globStatus(self._path.suffix(f"/{pattern}")):
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def read(self, name: str) -> str:
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return stream.readAllBytes().decode()

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it exists or another writer wins the race."""
        target_path, temp_path = (
            self._path.suffix(f"/{filename}")
            for filename in (name, f"{name}.{uuid4().hex}")
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        try:
            if self._files.getUri().getScheme() != "file":
                return not self._files.exists(target_path) and self._files.rename(
                    temp_path, target_path
                )
            # A local rename would overwrite an existing target, whereas a hard link fails.
            os.link(
                *(
                    self._files.pathToFile(path).getPath()
                    for path in (temp_path, target_path)
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="relist-")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave that unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = _get_local_temp_dir()
    return (
        f"{base_dir.rstrip('/')}/relist/{sc.applicationId}/{prefix}-{uuid4().hex[:12]}"
    )


def save_parquet(
    rows: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> None:
    """Write Parquet to a path that doesn't exist yet.

    Uses the session's codec if set, otherwise zstd, which halves JSON size at about the same speed.
    """
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    rows.write.parquet(path, partitionBy=partition_by, compression=codec)


@dataclass(frozen=True)
class MaterializedRows:
    """A DataFrame backed by storage, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def write_new(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, str] | None = None,
    partition_cols: Sequence[str] = (),
) -> MaterializedRows:
    """Write rows to a new path, computing the SQL aggregates in `metrics` in the same pass.

    `partition_cols` only determine the folder layout and are excluded from the returned rows.
    """
    observation = Observation()
    aggregates = {"_count": "count(*)", **(metrics or {})}
    metric_cols = [
        F.expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    ]
    save_parquet(
        rows.observe(observation, *metric_cols), path, list(partition_cols) or None
    )
    metric_values = dict(observation.get)
    schema = StructType(
        [field for field in rows.schema if field.name not in partition_cols]
    )
    stored_df = rows.sparkSession.read.schema(schema).parquet(
        path, recursiveFileLookup=True
    )
    return MaterializedRows(stored_df, metric_values.pop("_count"), metric_values)


def materialize(
    rows: DataFrame, metrics: Mapping[str, str] | None = None
) -> MaterializedRows:
    """Write rows to scratch storage so multiple steps can reuse them without recomputation.

    Unlike a cache, the result survives executor loss, and Spark knows its actual size when deciding
    whether to broadcast it.
    """
    return write_new(rows, new_folder(rows.sparkSession, "scratch"), metrics)


@dataclass(frozen=True)
class FilterResult:
    """The filtered rows (`kept`) and a single row of counts over the full input (`tallies`)."""

    kept: DataFrame
    tallies: DataFrame


def filter_with_metrics(
    rows: DataFrame, metrics: Mapping[str, str], keep: Callable[[DataFrame], DataFrame]
) -> FilterResult:
    """Materialize `keep(rows)` and compute the SQL counts in `metrics` over `rows` in one pass.

    `keep` may only filter and select. If it shuffles, a retried task could be counted twice.
    """
    observation = Observation()
    metric_cols = [F.expr(aggregate).alias(name) for name, aggregate in metrics.items()]
    filtered_df = materialize(keep(rows.observe(observation, *metric_cols))).rows
    counts = [
        F.lit(count).cast("bigint").alias(name)
        for name, count in observation.get.items()
    ]
    return FilterResult(
        filtered_df, rows.sparkSession.range(1, numPartitions=1).select(*counts)
    )
