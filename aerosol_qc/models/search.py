"""Exact k-nearest-neighbour search within a bounded batch of points, run by each task of a kNN join."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

MIN_LEAF_POINTS = 16
CHUNK_QUERIES = 256
MAX_OPEN_LEAVES = 100_000


class OwnedPoints(NamedTuple):
    """Points, one per row, with their owner IDs. Points with the same owner are never neighbours."""

    points: np.ndarray
    owners: np.ndarray

    def take(self, indices: np.ndarray) -> "OwnedPoints":
        return OwnedPoints(self.points[indices], self.owners[indices])


def nearest_in_batch(
    queries: OwnedPoints,
    candidates: OwnedPoints,
    k: int,
    sq_radius: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's k nearest candidates, optionally within a per-query squared radius `sq_radius`.

    Returns squared distances and candidate indices, nearest first, padded with infinity and -1 respectively.
    Ties are broken by the lowest candidate index.
    """
    retained = _prune_duplicate_candidates(candidates, k)
    tree = _Tree(candidates.take(retained))
    n_queries = len(queries.owners)
    sq_radius = _upper_bounds(tree, queries, k) if sq_radius is None else sq_radius
    distances = np.full((n_queries, k), np.inf)
    indices = np.full((n_queries, k), -1)
    chunks = _chunk_indices(n_queries)
    while chunks:
        chunk = chunks.pop()
        query, leaf = tree.leaves_in_reach(queries.take(chunk), sq_radius[chunk])
        if len(leaf) > MAX_OPEN_LEAVES and len(chunk) > 1:
            chunks += np.array_split(chunk, 2)
            continue
        query, index, distance = tree.points_in_reach(
            queries.take(chunk), sq_radius[chunk], query, leaf
        )
        rank = (
            np.arange(len(query)) - np.searchsorted(query, np.arange(len(chunk)))[query]
        )
        top_k = np.flatnonzero(rank < k)
        output_idx = chunk[query[top_k]], rank[top_k]
        distances[output_idx], indices[output_idx] = (
            distance[top_k],
            retained[index[top_k]],
        )
    return distances, indices


def _chunk_indices(count: int) -> list[np.ndarray]:
    return np.array_split(np.arange(count), count // CHUNK_QUERIES + 1)


def _prune_duplicate_candidates(candidates: OwnedPoints, k: int) -> np.ndarray:
    """Return the candidate indices left after dropping redundant duplicates.

    Among identical points, only the first 2k (at most k per owner) can be a nearest neighbour of any query.
    """
    retained = np.arange(len(candidates.owners))
    if _count_prior_duplicates(candidates.points).max() >= 2 * k:
        retained = retained[_count_prior_duplicates(np.column_stack(candidates)) < k]
        retained = retained[
            _count_prior_duplicates(candidates.points[retained]) < 2 * k
        ]
    return retained


def _count_prior_duplicates(rows: np.ndarray) -> np.ndarray:
    order = np.lexsort(rows.T)
    positions = np.arange(len(rows))
    is_first = np.concatenate(
        [[True], (rows[order[1:]] != rows[order[:-1]]).any(axis=1)]
    )
    counts = np.empty(len(rows), dtype=int)
    counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return counts


def _upper_bounds(tree: "_Tree", queries: OwnedPoints, k: int) -> np.ndarray:
    """Return an upper bound on each query's squared distance to its k-th nearest candidate.

    If too few nearby points have a different owner, the bound comes from a tree that excludes the query's owner.
    Two fallback trees cover all such queries, each excluding half of the affected owners.
    """
    bounds = tree.kth_distance_nearby(queries, k)
    unbounded_owners = np.unique(queries.owners[np.isinf(bounds)])
    for excluded_owners in (unbounded_owners[::2], unbounded_owners[1::2]):
        unbounded = np.isinf(bounds) & np.isin(queries.owners, excluded_owners)
        eligible = ~np.isin(tree.held.owners, excluded_owners)
        if unbounded.any() and eligible.any():
            bounds[unbounded] = _Tree(tree.held.take(eligible)).kth_distance_nearby(
                queries.take(unbounded), k
            )
    return bounds


def _sum_of_squares(differences: Iterable[np.ndarray]) -> np.ndarray:
    """Sum squared differences in coordinate order, so rounding never makes a lower bound exceed the distance."""
    total = 0.0
    for difference in differences:
        total += np.square(difference, out=difference)
    return total


def _ranges_by_level(leaf_values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the minimum and maximum leaf value under each node, by level from the root down."""
    levels = [(leaf_values.min(axis=-1), leaf_values.max(axis=-1))]
    while levels[0][0].shape[-1] > 1:
        low, high = levels[0]
        levels.insert(
            0,
            (
                np.minimum(low[..., ::2], low[..., 1::2]),
                np.maximum(high[..., ::2], high[..., 1::2]),
            ),
        )
    return levels


class _Tree:
    """A balanced k-d tree with traversal vectorized across queries."""

    def __init__(self, candidates: OwnedPoints):
        n_points = len(candidates.owners)
        by_axis = np.ascontiguousarray(candidates.points.T)
        depth = int(np.log2(max(n_points // MIN_LEAF_POINTS, 1)))
        # Pad the leaves to equal size with out-of-range indices, which wrap around to the first points.
        members = np.arange(n_points + -n_points % 2**depth)[None, :]
        self.cuts = []
        for _ in range(depth):
            values = by_axis.take(members, 1, mode="wrap")
            nodes = np.arange(len(members))
            half = members.shape[1] // 2
            axes = values.std(axis=2).argmax(axis=0)
            order = np.argpartition(values[axes, nodes], half)
            self.cuts.append((axes, values[axes, nodes, order[:, half]]))
            members = np.take_along_axis(members, order, axis=1).reshape(-1, half)
        values = by_axis.take(members, 1, mode="wrap")
        self.held = candidates
        self.members = members
        self.member_owners = candidates.owners.take(members, mode="wrap")
        self.member_values = np.where(members < n_points, values, np.nan)
        self.boxes = _ranges_by_level(values)
        self.sole_owners = [
            np.where(low == high, low, -1)
            for low, high in _ranges_by_level(self.member_owners)
        ]

    def kth_distance_nearby(self, queries: OwnedPoints, k: int) -> np.ndarray:
        """Return each query's k-th squared distance in the smallest enclosing node with several times k points."""
        n_queries, dimensions = queries.points.shape
        nodes = np.zeros(n_queries, dtype=int)
        node_size = self.members.size
        for axes, thresholds in self.cuts:
            if node_size // 2 < 2 * k + 8 * dimensions:
                break
            nodes = 2 * nodes + (
                queries.points[np.arange(n_queries), axes[nodes]] >= thresholds[nodes]
            )
            node_size //= 2
        bounds = np.full(n_queries, np.inf)
        if node_size < k:
            return bounds
        node_values = self.member_values.reshape(dimensions, -1, node_size)
        node_owners = self.member_owners.reshape(-1, node_size)
        for chunk in _chunk_indices(n_queries):
            (points, owners), node_idx = queries.take(chunk), nodes[chunk]
            sq_dist = _sum_of_squares(
                values[node_idx] - axis[:, None]
                for values, axis in zip(node_values, points.T)
            )
            sq_dist[np.isnan(sq_dist) | (node_owners[node_idx] == owners[:, None])] = (
                np.inf
            )
            bounds[chunk] = np.partition(sq_dist, k - 1)[:, k - 1]
        return bounds

    def leaves_in_reach(
        self, queries: OwnedPoints, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) index pairs where the leaf's bounding box is within the query's radius.

        Leaves that contain only points of the query's owner are skipped.
        """
        query = np.arange(len(sq_radius))
        node = np.zeros(len(sq_radius), dtype=int)
        by_axis = np.ascontiguousarray(queries.points.T)
        for level, ((low, high), sole_owner) in enumerate(
            zip(self.boxes, self.sole_owners)
        ):
            if level:
                query = query.repeat(2)
                node = (2 * node[:, None] + [0, 1]).ravel()
            x = by_axis.take(query, axis=1)
            sq_dist = _sum_of_squares(
                np.minimum(
                    np.maximum(x, low.take(node, axis=1)), high.take(node, axis=1)
                )
                - x
            )
            active = np.flatnonzero(
                (sq_dist <= sq_radius[query])
                & (sole_owner[node] != queries.owners[query])
            )
            query, node = query[active], node[active]
        return query, node

    def points_in_reach(
        self,
        queries: OwnedPoints,
        sq_radius: np.ndarray,
        query: np.ndarray,
        leaf: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search the given leaves for points within each query's radius that have a different owner.

        Returns query indices, point indices and squared distances, sorted by query and then by distance.
        """
        axes = zip(self.member_values, queries.points.T)
        sq_dist = _sum_of_squares(
            values.take(leaf, axis=0) - axis[query, None] for values, axis in axes
        )
        hits = np.flatnonzero(sq_dist <= sq_radius[query, None])
        pair, member = np.divmod(hits, self.members.shape[1])
        query, index = query[pair], self.members[leaf[pair], member]
        eligible = self.held.owners[index] != queries.owners[query]
        query, index, distance = (
            query[eligible],
            index[eligible],
            sq_dist.take(hits[eligible]),
        )
        distance_rank = np.unique(distance, return_inverse=True)[1]
        order = np.argsort(
            (query * len(distance) + distance_rank) * self.members.size + index
        )
        return query[order], index[order], distance[order]
