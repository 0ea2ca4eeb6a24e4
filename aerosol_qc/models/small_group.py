"""In-memory versions of `detectors` for groups that fit in one task, so an ensemble needs one pass and one search."""

from collections import Counter
from itertools import combinations

import numpy as np

from aerosol_qc.models import lloyd
from aerosol_qc.models.points import squared_distances
from aerosol_qc.models.search import OwnedPoints, nearest_in_batch
from aerosol_qc.operators.regression import MAX_SQUARED_CORRELATION

NEAREST_NEIGHBOURS = 5
LOF_NEIGHBOURS = 20
BAGGING_NEIGHBOURS = 35
HISTOGRAM_BINS = 10
HISTOGRAM_SMOOTHING = 0.1
CLUSTERS = 8
LARGE_CLUSTER_PERCENT = 90
CLUSTER_SIZE_RATIO = 5

# Keeps a point's density finite when all of its neighbours are duplicates of it.
MIN_REACHABILITY_DISTANCE = 1e-10


class SmallGroup:
    """Outlier scoring for a time-ordered group of more than `max_neighbours` points. Undefined scores are NaN."""

    def __init__(self, points: np.ndarray, max_neighbours: int):
        self.points = points
        self._most_neighbours = max_neighbours
        self._found = None

    def nearest(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances and indices of each point's k nearest neighbours, excluding itself."""
        if self._found is None:
            owned_points = OwnedPoints(self.points, np.arange(len(self.points)))
            self._found = nearest_in_batch(
                owned_points, owned_points, self._most_neighbours
            )
        return self._found[0][:, :k], self._found[1][:, :k]

    def knn_distance(self) -> np.ndarray:
        return np.sqrt(self.nearest(NEAREST_NEIGHBOURS)[0]).mean(axis=1)

    def abod(self) -> np.ndarray:
        sq_dist, neighbours = self.nearest(NEAREST_NEIGHBOURS)
        offsets = self.points[neighbours] - self.points[:, None]
        sq_dist = np.ma.masked_equal(sq_dist, 0)
        left, right = np.array(list(combinations(range(NEAREST_NEIGHBOURS), 2))).T
        angles = (offsets[:, left] * offsets[:, right]).sum(axis=2) / (
            sq_dist[:, left] * sq_dist[:, right]
        )
        return (-angles.var(axis=1) * (angles.max(axis=1) > angles.min(axis=1))).filled(
            np.nan
        )

    def lof(self, k: int = LOF_NEIGHBOURS) -> np.ndarray:
        sq_dist, neighbours = self.nearest(k)
        reachability = np.sqrt(np.maximum(sq_dist, sq_dist[:, -1][neighbours]))
        density = 1 / (reachability.mean(axis=1) + MIN_REACHABILITY_DISTANCE)
        return density[neighbours].mean(axis=1) / density

    def feature_bagging(self, subsets: Counter) -> np.ndarray:
        def project(axes: tuple[int, ...]) -> SmallGroup:
            return (
                self
                if len(axes) == self.points.shape[1]
                else SmallGroup(self.points[:, axes], BAGGING_NEIGHBOURS)
            )

        return sum(
            project(axes).lof(BAGGING_NEIGHBOURS) * count / subsets.total()
            for axes, count in subsets.items()
        )

    def hbos(self) -> np.ndarray:
        scores = np.zeros(len(self.points))
        for values in self.points.T:
            if span := np.ptp(values):
                bins = np.minimum(
                    HISTOGRAM_BINS * (values - values.min()) / span, HISTOGRAM_BINS - 1
                ).astype(int)
                density = (
                    np.bincount(bins)[bins] / len(values) / (span / HISTOGRAM_BINS)
                )
                scores -= np.log2(density + HISTOGRAM_SMOOTHING)
        return scores

    def pca(self) -> np.ndarray:
        size, dimensions = self.points.shape
        residuals = (self.points - self.points.mean(axis=0)).T.copy()
        scores = np.zeros(size)
        for axis, values in enumerate(self.points.T):
            variance = (residuals[axis] ** 2).mean()
            if (
                size <= dimensions + 1
                or not np.ptp(values)
                or variance < (1 - MAX_SQUARED_CORRELATION) * values.var()
            ):
                return np.full(size, np.nan)
            scores += residuals[axis] ** 2 / variance
            for residual in residuals[axis + 1 :]:
                residual -= (
                    (residual * residuals[axis]).mean() / variance * residuals[axis]
                )
        return scores

    def cblof(self, seed: int) -> np.ndarray:
        labels = squared_distances(
            lloyd.fit_centres(self.points, CLUSTERS, seed), self.points
        ).argmin(axis=0)
        order, starts = lloyd.group_equal_rows(labels[:, None])
        centres = lloyd.cluster_means(self.points[order], np.ones(len(order)), starts)
        sizes = np.diff(starts, append=len(order))
        by_size = np.lexsort([*centres.T[::-1], -sizes])
        sizes = sizes[by_size]
        coverage_met = 100 * sizes.cumsum()[:-1] >= LARGE_CLUSTER_PERCENT * len(order)
        ratio_met = sizes[:-1] >= CLUSTER_SIZE_RATIO * sizes[1:]
        n_large = next(
            (
                mask.argmax() + 1
                for mask in (coverage_met & ratio_met, coverage_met, ratio_met)
                if mask.any()
            ),
            len(sizes),
        )
        return np.sqrt(
            squared_distances(centres[by_size[:n_large]], self.points).min(axis=0)
        )
