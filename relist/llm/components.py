"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.llm.arrays import splitmix64
from relist.llm.frames import lookup
from relist.sources.folders import MaterializedRows, materialize

# Approximate number of edges a task buffers in memory.
LINKS_AT_ONCE = 1_000_000


class UnionFind:
    """Union-find over nodes 0 to n - 1 with batched unions and O(n) memory."""

    def __init__(self, size: int) -> None:
        self._roots = np.arange(size)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        roots_differ = self._roots[left] != self._roots[right]
        if roots_differ.any():
            self._waiting.append(np.stack((left[roots_differ], right[roots_differ])))
            self._n_waiting += int(roots_differ.sum())
        if self._n_waiting > len(self._roots):
            self.roots()

    def roots(self) -> np.ndarray:
        """Apply pending unions and return each node's root: the smallest node in its component."""
        roots = self._roots
        edges = np.concatenate([np.empty((2, 0), np.int64), *self._waiting], axis=1)
        while edges.size:
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        self._roots, self._waiting, self._n_waiting = roots, [], 0
        return roots


def connected_components(edges: DataFrame) -> MaterializedRows:
    """Return `node` and `component` for each node in `edges` (two non-null long columns).

    A component's id is one of its node ids. The graph is contracted level by level: each task
    computes local components, each node takes its lowest-ranked candidate root across tasks, and
    edges between different roots form the next graph. Roots are ranked by a different hash at each
    level, so even long paths shrink geometrically. Each level is materialized to truncate lineage.
    """
    graph = materialize(edges.toDF("left", "right"))
    levels: list[MaterializedRows] = []
    while graph.count or not levels:
        roots = graph.rows.mapInArrow(
            partial(_find_local_roots, level=len(levels)),
            "node long, root long, rank long",
        )
        level = materialize(
            roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
        )
        levels.append(level)
        labeled = lookup(
            lookup(graph.rows, "left", level, "one"), "right", level, "other"
        )
        cross_edges = labeled.filter("one != other").selectExpr(
            "least(one, other)", "greatest(one, other)"
        )
        graph = materialize(cross_edges.toDF("left", "right").distinct())

    components = levels.pop()
    for level in reversed(levels):
        joined_df = lookup(level.rows, "component", components, "above")
        resolved_df = joined_df.selectExpr(
            "node", "coalesce(above, component) AS component"
        )
        components = replace(level, rows=resolved_df)
    return materialize(components.rows) if levels else components


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for edges in _batch_edges(batches):
        ranks, first_indices, inverse = np.unique(
            splitmix64(edges.ravel() + level), return_index=True, return_inverse=True
        )
        nodes = edges.ravel()[first_indices]
        union_find = UnionFind(len(nodes))
        union_find.link(*inverse.reshape(2, -1))
        roots = union_find.roots()
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )


def _batch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield arrays of shape (2, n) with about `LINKS_AT_ONCE` edges each."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += len(batch)
        if n_edges >= LINKS_AT_ONCE:
            yield np.concatenate(buffer, axis=1)
            buffer, n_edges = [], 0
    if n_edges:
        yield np.concatenate(buffer, axis=1)
