"""Atomic publishing of newly written folders through versioned commit markers."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from relist.sources.folders import Folder


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the location while this one was writing."""


class VersionedStore:
    """A store of immutable folders under `versions/` and numbered commit markers under `commits/`.

    The latest marker defines the current state, so a job that fails before committing has no effect.
    Concurrency control is optimistic: of two jobs starting from one version, only one can commit.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._home = Folder(spark, self.location)
        if self._home.is_file() or not {"commits", "versions"}.issuperset(
            self._home.names()
        ):
            raise ValueError(
                f"{location} holds other data; to start from it, pass it as a seed"
            )

    def new_folder(self) -> str:
        """Return a unique folder path relative to the store location."""
        return f"versions/{uuid4().hex}"

    def current(self) -> tuple[int, Any]:
        """Return the latest commit's version and metadata, or (0, None) if there are no commits."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        return version, (
            json.loads(self._home.read(_commit_marker_path(version)))
            if version
            else None
        )

    def advance(self, base_version: int, metadata: Any) -> None:
        """Commit the next version, or raise `ConcurrentWriteError` if it already exists."""
        if not self._home.create(
            _commit_marker_path(base_version + 1), json.dumps(metadata)
        ):
            raise ConcurrentWriteError(
                f"{self.location} changed during the run; run it again"
            )

    def _is_free(self, version: int) -> bool:
        return not self._home.has(_commit_marker_path(version))


def _commit_marker_path(version: int) -> str:
    return f"commits/{version:010d}"
