"""Spatial partitioning of each group's feature space into tiles with a bounded number of points."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosol_qc.models.points import GROUP, apply_to_batches, coordinates, hash_bucket
from aerosol_qc.operators.joins import Lookup
from aerosol_qc.session import materialize

TILE_KEY = (GROUP, "tile")
ROOT_TILE = 1
MAX_DEPTH = 6
SPLIT_SAMPLE_ROWS = 4096
SPLITS_SCHEMA = f"{GROUP} bigint, tile bigint, axes array<int>, cuts array<double>"

# Descend one level of a tile's k-d tree, emitting each child that intersects a ball of squared radius `_reach`.
# Node i has children 2i + 1 and 2i + 2. A leaf has no split threshold, so it maps to itself.
SPLIT_OFFSET_EXPR = "(get(point, get(axes, _node)) - get(cuts, _node))"
CHILD_NODES_EXPR = f"""explode(CASE WHEN {SPLIT_OFFSET_EXPR} * {SPLIT_OFFSET_EXPR} <= _reach THEN array(2 * _node + 1, 2 * _node + 2)
                             WHEN {SPLIT_OFFSET_EXPR} <= 0 THEN array(2 * _node + 1)
                             WHEN {SPLIT_OFFSET_EXPR} > 0 THEN array(2 * _node + 2)
                             ELSE array(_node) END)"""


@dataclass(frozen=True)
class Tiling:
    """A hierarchy of spatial splits, together with the input points and their assigned `tile`.

    Each level has one row per oversized tile, containing a small k-d tree built from a sample of that tile. Sampling
    only determines the splits; no points are dropped. Tiles that remain oversized are split again at the next level.
    """

    levels: tuple[Lookup, ...]
    points: DataFrame

    @classmethod
    def of(cls, points: DataFrame, tile_rows: int) -> "Tiling":
        """Build a tiling from materialized points. Fewer than `tile_rows` points may share the same coordinates."""
        levels, tiled_df = [], _assign_root_tile(points)
        while True:
            sizes = tiled_df.groupBy(*TILE_KEY).count()
            oversized = Lookup(
                materialize(sizes.filter(F.col("count") > tile_rows)), TILE_KEY
            )
            if not oversized.size:
                return cls(tuple(levels), tiled_df)
            sample = oversized.join(tiled_df, "inner").filter(
                hash_bucket("count", len(levels)) < SPLIT_SAMPLE_ROWS
            )
            splits = apply_to_batches(
                sample,
                TILE_KEY,
                lambda batch: _grow_tree(batch, tile_rows),
                SPLITS_SCHEMA,
            )
            levels.append(Lookup(materialize(splits), TILE_KEY))
            tiled_df = materialize(_descend(tiled_df, levels[-1], F.lit(-1.0)))

    def locate(self, queries: DataFrame) -> DataFrame:
        """Add the `tile` that contains each query point."""
        return self.cover(queries, F.lit(-1.0))

    def cover(self, queries: DataFrame, squared_radius: Column) -> DataFrame:
        """Return one row per query and `tile` that intersects the ball around the query point."""
        tiled_df = _assign_root_tile(queries)
        for level in self.levels:
            tiled_df = _descend(tiled_df, level, squared_radius)
        return tiled_df


def _assign_root_tile(points: DataFrame) -> DataFrame:
    return points.withColumn("tile", F.lit(ROOT_TILE).cast("bigint"))


def _descend(tiled_df: DataFrame, level: Lookup, squared_radius: Column) -> DataFrame:
    traversal_df = level.join(tiled_df).withColumns(
        {"_reach": squared_radius, "_node": F.lit(0)}
    )
    for _ in range(MAX_DEPTH):
        traversal_df = traversal_df.withColumn("_node", F.expr(CHILD_NODES_EXPR))
    child_tile = F.when(
        F.col("_node") > 0, F.col("tile") * 2 ** (MAX_DEPTH + 1) + F.col("_node")
    )
    return traversal_df.withColumn("tile", F.coalesce(child_tile, "tile")).select(
        *tiled_df.columns
    )


def _grow_tree(sample: pa.Table, tile_rows: int) -> pa.Table:
    """Build a k-d tree from the sample, deep enough (up to `MAX_DEPTH`) to keep its leaves well under `tile_rows`."""
    depth = int(
        np.clip(
            np.ceil(np.log2(1.5 * sample["count"][0].as_py() / tile_rows)), 1, MAX_DEPTH
        )
    )
    nodes = [coordinates(sample)]
    axes = []
    thresholds = []
    for node in range(2**depth - 1):
        axis, threshold = _median_split(nodes[node])
        left_mask = nodes[node][:, axis] <= threshold
        nodes += [nodes[node][left_mask], nodes[node][~left_mask]]
        axes.append(axis)
        thresholds.append(threshold)
    tree = {"axes": pa.array([axes], pa.list_(pa.int32())), "cuts": [thresholds]}
    return pa.table({key: sample[key][:1] for key in TILE_KEY} | tree)


def _median_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis with the widest interdecile range and a near-median threshold with points on both sides."""
    if len(points) < 2 or not np.ptp(points, axis=0).any():
        return 0, np.inf
    lower, median, upper = np.quantile(points, [0.1, 0.5, 0.9], axis=0, method="lower")
    axis = int(np.lexsort((np.ptp(points, axis=0), upper - lower))[-1])
    values = points[:, axis]
    return axis, float(min(median[axis], values[values < values.max()].max()))
