"""Spatial clustering of unsafe driving into hotspot zones."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mastline.checkpoints import checkpoint, checkpoint_and_aggregate
from mastline.functions.geo import HAS_GPS_FIX
from mastline.operators.lookup import LookupTable
from mastline.operators.safety import safety_conditions
from mastline.settings import SafetyPolicy
from mastline.tuning import TASK_ROWS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_DEGREE = 10_000

# A cell ID packs the row in the high bits and the column in the low bits, both offset to be positive, so IDs sort by (y, x).
_AXIS_BITS = 22
_ROW_STRIDE = 1 << _AXIS_BITS
_AXIS_OFFSET = _ROW_STRIDE // 2
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)

# Log2 of the tile side length at each level. The last level covers the globe.
_TILE_BITS = (7, 11, 14, 17, 20, _AXIS_BITS)


def hotspot_zones(
    samples: DataFrame, policy: SafetyPolicy = SafetyPolicy(), min_samples: int = 3
) -> DataFrame:
    """Find grid cells with at least ``min_samples`` unsafe samples and cluster adjacent ones into zones.

    A zone is identified by its minimum cell, ordered by ``cell_y`` and then ``cell_x``.
    """
    conditions = safety_conditions(policy)
    y, x = (
        F.floor(F.col(name) * CELLS_PER_DEGREE) + _AXIS_OFFSET
        for name in ("latitude", "longitude")
    )
    hotspot_cells_df = (
        samples.where(
            (conditions["overspeed"] | conditions["tall_moving"]) & F.expr(HAS_GPS_FIX)
        )
        .groupBy((y * _ROW_STRIDE + x).alias("cell"))
        .agg(F.count("*").alias("unsafe_samples"))
        .where(F.col("unsafe_samples") >= min_samples)
    )
    cells_df = _with_connected_components(hotspot_cells_df)
    zones_df = cells_df.groupBy("zone").agg(
        F.count("*").alias("zone_cells"), F.sum("unsafe_samples").alias("zone_samples")
    )
    return (
        LookupTable.build(zones_df, ["zone"])
        .attach(cells_df, "zone_cells", "zone_samples", spread=F.col("cell"))
        .select(
            *_decode_cell("cell"),
            "unsafe_samples",
            *_decode_cell("zone"),
            "zone_cells",
            "zone_samples",
        )
    )


def _decode_cell(cell_col: str) -> tuple[Column, Column]:
    y = F.shiftright(cell_col, _AXIS_BITS) - _AXIS_OFFSET
    x = F.pmod(cell_col, _ROW_STRIDE) - _AXIS_OFFSET
    return y.alias(f"{cell_col}_y"), x.alias(f"{cell_col}_x")


def _with_connected_components(cells_df: DataFrame) -> DataFrame:
    """Add each cell's connected component as ``zone``, using hierarchical tiling.

    One task resolves the edges within a tile. Cross-tile edges are remapped to the current component
    roots and deferred to the next level, which therefore only sees edges between its subtiles. The number
    of passes is bounded regardless of component diameter. Once few edges remain, one pass resolves them all.
    """
    cells_df = checkpoint(cells_df)
    neighbours = F.explode(
        F.array(*(F.col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    candidate_edges_df = cells_df.select(
        F.col("cell").alias("a"), neighbours.alias("b")
    )
    edges_df = candidate_edges_df.join(
        cells_df.select(F.col("cell").alias("b")), "b", "left_semi"
    )
    components_df = cells_df.withColumn("zone", F.col("cell"))
    for level_bits in _TILE_BITS:
        edges_df, stats = checkpoint_and_aggregate(edges_df, count=F.count("*"))
        tile_bits = (
            level_bits if stats["count"] > TASK_ROWS.of(cells_df) else _AXIS_BITS
        )
        is_same_tile = _tile_id("a", tile_bits) == _tile_id("b", tile_bits)
        edges_by_tile = (
            edges_df.where(is_same_tile)
            .withColumn("tile", _tile_id("a", tile_bits))
            .groupBy("tile")
        )
        roots_df = checkpoint(
            edges_by_tile.applyInArrow(_union_find, "member long, root long")
        )
        components_df = _remap_to_roots(components_df, "zone", roots_df)
        if tile_bits == _AXIS_BITS:
            break
        edges_df = _remap_to_roots(
            _remap_to_roots(edges_df.where(~is_same_tile), "a", roots_df), "b", roots_df
        ).distinct()
    return components_df


def _tile_id(cell_col: str, tile_bits: int) -> Column:
    mask = (1 << tile_bits) - 1
    return F.col(cell_col).bitwiseOR(mask * _ROW_STRIDE + mask)


def _remap_to_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.withColumnRenamed("member", column), column, "left")
    return joined_df.withColumn(column, F.coalesce("root", column)).drop("root")


def _union_find(links: pa.Table) -> pa.Table:
    """Map each non-root node to the minimum ID in its connected component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            grandparent = parent.get(parent[node], parent[node])
            parent[node] = grandparent
            node = grandparent
        return node

    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        if min_root != max_root:
            parent[max_root] = min_root
    return pa.table(
        {"member": list(parent), "root": [find_root(node) for node in parent]}
    )
