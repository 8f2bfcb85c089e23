"""Pairwise comparison within buckets, split into bounded-size tiles to handle skew.

Buckets are hashed into bins of about a quarter of the tile capacity, and a bin that fits is
processed as one tile. A hot bucket is almost always a single cluster of near duplicates. Pairs
already known to be connected are skipped, which keeps the work on such a cluster linear.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.llm.components import connected_components
from relist.llm.frames import lookup
from relist.sources.folders import MaterializedRows, materialize

# Maximum total row weight per tile. A row holding only a fingerprint has weight 1.
TILE_WEIGHT = 65_536


def assign_bins(
    rows: DataFrame, total: int, weight: str = "1"
) -> tuple[DataFrame, DataFrame | None]:
    """Map each row's `bucket` to a `bin`, given the `total` of the SQL expression `weight`.

    Returns the rows in bins that fit in one tile, and the rows in oversized bins (None if there are
    none). The latter have a `parts` column: the number of half-tile parts their bin splits into.
    """
    binned = rows.withColumn(
        "bin", F.pmod("bucket", F.lit(math.ceil(4 * total / TILE_WEIGHT) + 1))
    )
    n_parts = F.expr(f"{_num_parts_sql(f'sum({weight})')} AS parts")
    oversized_bins = materialize(binned.groupBy("bin").agg(n_parts).filter("parts > 2"))
    if not oversized_bins.count:
        return binned, None
    with_parts = lookup(binned, "bin", oversized_bins, "parts")
    return with_parts.filter("parts IS NULL").drop("parts"), with_parts.filter(
        "parts IS NOT NULL"
    )


def connect_in_tiles(
    rows: DataFrame,
    edge_fn: Callable[[pa.Table], pa.Table],
    total: int,
    weight: str = "1",
) -> MaterializedRows:
    """Return the same `connected_components` as an all-pairs comparison within each `bucket`.

    `edge_fn` takes a tile and returns edges (`left`, `right`) between its `node` values. Rows
    flagged `in_core` are already connected to each other.

    An oversized bin is first split into parts using two different hashes, and each part is
    processed independently. The resulting component with the largest weight is the bin's core. Each
    part of the non-core rows is then compared with every part of the bin, so no pair outside the
    core is missed.
    """

    def find_edges(tiles: DataFrame, *tile_keys: str) -> DataFrame:
        grouped = tiles.select(*rows.columns, "in_core", *tile_keys).groupBy(*tile_keys)
        return grouped.applyInArrow(
            lambda table: edge_fn(table), "left long, right long"
        )

    regular, oversized = assign_bins(
        rows.withColumn("in_core", F.lit(False)), total, weight
    )
    if oversized is None:
        return connected_components(find_edges(regular, "bin"))

    part_ids = (
        "array(pmod(xxhash64(node, 0), parts), pmod(xxhash64(node, 1), parts) + parts)"
    )
    salted = oversized.withColumn("part", F.explode(F.expr(part_ids)))
    initial_components = connected_components(
        find_edges(regular, "bin").union(find_edges(salted, "bin", "part"))
    )
    labelled = lookup(oversized, "node", initial_components, "component")
    remaining_edges = find_edges(_explode_part_pairs(labelled, weight), "bin", "pair")
    return connected_components(initial_components.rows.union(remaining_edges))


def _num_parts_sql(weight: str) -> str:
    return f"ceil(2 * ({weight}) / {TILE_WEIGHT})"


def _explode_part_pairs(labelled: DataFrame, weight: str) -> DataFrame:
    """Replicate each row for every `pair` of parts it belongs to, skipping core-to-core pairs."""
    component_weight = "if(component IS NULL, 0, weight)"
    layout = f"""struct(
        max_by(component, {component_weight}) AS core,
        {_num_parts_sql(f"max({component_weight})")} AS core_parts,
        {_num_parts_sql(f"sum(weight) - max({component_weight})")} AS other_parts)"""
    weights = labelled.groupBy("bin", "component").agg(
        F.expr(f"sum({weight}) AS weight")
    )
    layouts = materialize(weights.groupBy("bin").agg(F.expr(layout).alias("layout")))
    # Core parts are numbered after the non-core parts.
    part_id = """if(in_core, other_parts + pmod(xxhash64(node), core_parts),
                 pmod(xxhash64(node), other_parts))"""
    partner_ids = (
        "array_remove(sequence(0, other_parts + if(in_core, 0, core_parts) - 1), part)"
    )
    return (
        lookup(labelled, "bin", layouts, "layout")
        .select("*", "layout.*")
        .filter("other_parts > 0")
        .withColumn("in_core", F.expr("(component = core) IS TRUE"))
        .withColumn("part", F.expr(part_id))
        .withColumn("partner", F.explode(F.expr(partner_ids)))
        .withColumn("pair", F.expr("sort_array(array(part, partner))"))
    )
