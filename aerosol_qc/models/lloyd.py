"""NumPy k-means for points that fit in a single task. See `kmeans` for the distributed equivalent."""

import numpy as np

from aerosol_qc.models.points import squared_distances

CELL_BITS = 5
CENTRE_BITS = 36
RESTARTS = 5
MAX_STEPS = 1000
CONVERGENCE_TOLERANCE = 0.002


def round_to_bits(value, bits: int):
    """Round to `bits` significant bits, using basic arithmetic so scalars, arrays and Spark columns all agree."""
    scaled = value * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - value)


def group_equal_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort a matrix's rows, and the start offset of each run of equal rows."""
    order = np.lexsort(keys.T[::-1])
    return order, np.flatnonzero(
        np.append(True, (keys[order[1:]] != keys[order[:-1]]).any(axis=1))
    )


def quantize_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin points into cells by rounding to `CELL_BITS` significant bits; return each cell's minimum point and count."""
    points = points[np.lexsort(points.T[::-1])]
    order, offsets = group_equal_rows(round_to_bits(points, CELL_BITS))
    return points[order[offsets]], np.diff(offsets, append=len(points))


def init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-inertia centres from several k-means runs on weighted cells, independent of input order."""
    order = np.lexsort(cells.T[::-1])
    rng = np.random.default_rng(seed)
    cells, weights = cells[order], weights[order]
    if len(cells) <= k:
        return cells
    runs = [
        run_lloyd(cells, weights, _kmeans_plus_plus(cells, weights, k, rng), k)
        for _ in range(RESTARTS)
    ]
    return min(
        runs,
        key=lambda centres: (
            squared_distances(centres, cells).min(axis=0) * weights
        ).sum(),
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample candidates by weighted squared distance and keep the one that minimises inertia."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = squared_distances(points[centre_indices], points)[0]
    while len(centre_indices) < k:
        cumulative = np.cumsum(weights * min_distances)
        candidates = np.searchsorted(cumulative, rng.random(4) * cumulative[-1])
        candidate_distances = np.minimum(
            min_distances, squared_distances(points[candidates], points)
        )
        best = (candidate_distances * weights).sum(axis=1).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[best]
    return points[centre_indices]


def cluster_means(
    points: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of each contiguous segment of points starting at `offsets`.

    Rounding drops the bits that depend on summation order. Clipping to the segment's minimum and maximum makes the
    mean exact when all of its points are identical.
    """
    means = (
        np.add.reduceat(points * weights[:, None], offsets)
        / np.add.reduceat(weights, offsets)[:, None]
    )
    return round_to_bits(means, CENTRE_BITS).clip(
        np.minimum.reduceat(points, offsets), np.maximum.reduceat(points, offsets)
    )


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, proposed: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd's algorithm until a centre update would reassign at most `CONVERGENCE_TOLERANCE` of the total weight.

    While there are fewer than k clusters, the missing ones are reseeded from the farthest points of existing clusters.
    """
    centres = proposed
    prev_labels = None
    are_means = False
    for _ in range(MAX_STEPS):
        distances = squared_distances(proposed, points)
        labels = distances.argmin(axis=0)
        if (
            are_means
            and weights[labels != prev_labels].sum() / weights.sum()
            <= CONVERGENCE_TOLERANCE
        ):
            return centres
        order, offsets = group_equal_rows(labels[:, None].astype(np.int16))
        means = next_centres = cluster_means(points[order], weights[order], offsets)
        if len(means) < k:
            sort_keys = np.column_stack([distances.min(axis=0), points])
            farthest = sorted(
                (
                    max(sort_keys[members].tolist())
                    for members in np.split(order, offsets[1:])
                ),
                reverse=True,
            )
            next_centres = np.array(
                [*means, *(point for distance, *point in farthest if distance > 0)][:k]
            )
        centres = proposed
        prev_labels = labels
        are_means = len(proposed) == len(means) == len(next_centres)
        proposed = next_centres
    raise RuntimeError(f"the clusters did not settle in {MAX_STEPS} steps")


def fit_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit k-means and return the centres; each point belongs to the cluster of its nearest centre."""
    return run_lloyd(
        points, np.ones(len(points)), init_centres(*quantize_points(points), k, seed), k
    )
