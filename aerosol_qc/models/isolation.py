"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerosol_qc.models.points import (
    GROUP,
    SCORES_SCHEMA,
    Points,
    Shards,
    coordinates,
    hash_bucket,
    sort_by_time,
    to_scores_table,
)

TREES = 100
SAMPLES_PER_TREE = 256
SCORING_BATCH_ROWS = 512


def isolation_scores(
    points: Points, seed: int, trees: int = TREES, tree_points: int = SAMPLES_PER_TREE
) -> DataFrame:
    """Compute anomaly scores from 0 to 1 for groups with at least two points. Scores up to about 0.5 are normal.

    By design, each tree is fitted on a small random subsample. Large groups are therefore sampled down to the number
    of points the forest needs, and every shard fits an identical forest on that sample.
    """

    def score_batch(batch: pa.Table, training_table: pa.Table) -> pa.Table:
        forest = IsolationForest(
            coordinates(sort_by_time(training_table)),
            trees,
            tree_points,
            np.random.default_rng(seed),
        )
        return to_scores_table(batch, forest.scores(coordinates(batch)))

    def score_large_groups(large_groups: Points) -> DataFrame:
        sample_df = large_groups.rows.filter(
            hash_bucket("group_size", seed) < trees * tree_points
        )
        return Shards(large_groups.rows, [GROUP]).apply(
            sample_df, score_batch, SCORES_SCHEMA
        )

    return points.in_groups_of(2).by_size(
        lambda group: score_batch(group, group), SCORES_SCHEMA, score_large_groups
    )


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `size` points."""
    n = np.maximum(size, 3)
    return np.where(
        size > 2,
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n,
        np.maximum(size - 1, 0),
    )


class IsolationForest:
    """Vectorized forest that builds all trees level by level. Unsplittable nodes route their points to the left child."""

    def __init__(
        self,
        training_points: np.ndarray,
        trees: int,
        tree_points: int,
        rng: np.random.Generator,
    ):
        sample_size = min(tree_points, len(training_points))
        points = np.concatenate(
            [
                training_points[
                    rng.choice(len(training_points), sample_size, replace=False)
                ]
                for _ in range(trees)
            ]
        )
        nodes = np.repeat(np.arange(trees), sample_size)
        depths = np.zeros(trees)
        self.trees, self.levels = trees, []
        for _ in range(int(np.ceil(np.log2(sample_size)))):
            axes, thresholds = _draw_random_splits(points, nodes, len(depths), rng)
            self.levels.append((axes, thresholds))
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] > thresholds[nodes]
            )
            depths = np.repeat(depths + np.isfinite(thresholds), 2)
        self.paths = (
            depths + average_path_length(np.bincount(nodes, minlength=len(depths)))
        ) / average_path_length(sample_size)

    def scores(self, points: np.ndarray) -> np.ndarray:
        batches = np.array_split(points, len(points) // SCORING_BATCH_ROWS + 1)
        return np.concatenate([self._score_part(batch) for batch in batches])

    def _score_part(self, points: np.ndarray) -> np.ndarray:
        nodes = np.tile(np.arange(self.trees), (len(points), 1))
        values = points.ravel()
        row_offsets = np.arange(len(points))[:, None] * points.shape[1]
        for axes, thresholds in self.levels:
            nodes = 2 * nodes + (
                values.take(row_offsets + axes.take(nodes)) > thresholds.take(nodes)
            )
        return 2 ** -self.paths.take(nodes).mean(axis=1)


def _draw_random_splits(
    points: np.ndarray, nodes: np.ndarray, num_nodes: int, rng: np.random.Generator
):
    """For each node, pick a random non-constant feature and draw a split threshold uniformly from its range."""
    low = np.full((points.shape[1], num_nodes), np.inf)
    high = np.full((points.shape[1], num_nodes), -np.inf)
    for axis, values in enumerate(points.T):
        np.minimum.at(low[axis], nodes, values)
        np.maximum.at(high[axis], nodes, values)
    axes = np.where(low < high, rng.random(low.shape), -1).argmax(axis=0)
    low = low[axes, np.arange(num_nodes)]
    high = high[axes, np.arange(num_nodes)]
    can_split = low < high
    thresholds = np.full(num_nodes, np.inf)
    thresholds[can_split] = low[can_split] + rng.random(can_split.sum()) * (
        high[can_split] - low[can_split]
    )
    return axes, thresholds
