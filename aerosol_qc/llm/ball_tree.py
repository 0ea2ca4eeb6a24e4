"""Exact maximum inner product search over a shard of integer vectors.

Uses branch and bound on a ball tree (Ram and Gray, 2012). A query's inner product with any vector in a ball is at most
`dot(query, centre) + radius * norm(query)`. Queries traverse the tree as a batch, and a query is pruned from a subtree
as soon as that bound falls below its k-th best score.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_VECTORS = 128
NO_SCORE = np.iinfo(np.int64).min

# Bounds are computed in floating point, so they are widened by this fraction of the largest possible inner product.
FLOAT_TOLERANCE = 1e-9


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple["Ball", ...]


def build_tree(vectors: np.ndarray, members: np.ndarray) -> Ball:
    """Build a ball tree by median splits along the axis between two distant points, which also splits duplicates."""
    points = vectors[members].astype(float)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    children = ()
    if len(members) > LEAF_VECTORS:
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            members[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        children = tuple(build_tree(vectors, half) for half in halves)
    return Ball(
        centre,
        distances.max() + FLOAT_TOLERANCE * (distances.max() + np.linalg.norm(centre)),
        members,
        children,
    )


class TopKSearch:
    """Track each query's top `k` distinct `ids` and their `scores`.

    Only scores at or above the query's minimum score are kept. Unfilled slots are padded with `NO_SCORE`.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._floors = min_scores.copy()
        self._points = queries.astype(float)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search a shard best-first by upper bound, excluding each query's own id from its results."""
        root = build_tree(vectors, np.argsort(ids))
        tiebreaker = count()
        floats_are_exact = (
            self._lengths.max() * (np.linalg.norm(root.centre) + root.radius) < 2**53
        )
        heap = [
            (
                0.0,
                next(tiebreaker),
                root,
                np.arange(len(self._queries)),
                np.full(len(self._queries), np.inf),
            )
        ]
        while heap:
            _, _, ball, active_idx, bounds = heapq.heappop(heap)
            active_idx = active_idx[bounds >= self._floors[active_idx]]
            if not len(active_idx):
                continue
            points = self._points[active_idx]
            for child in ball.children:
                bounds = (
                    points @ child.centre + child.radius * self._lengths[active_idx]
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active_idx, bounds)
                )
            if not ball.children:
                scores = (
                    points if floats_are_exact else self._queries[active_idx]
                ) @ vectors[ball.members].T
                self._offer(active_idx, ids[ball.members], scores.astype(np.int64))

    def _offer(
        self, active_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.products += scores.size
        rows, columns = np.nonzero(scores >= self._floors[active_idx, None])
        query_idx = active_idx[rows]
        ids = ids[columns]
        scores = scores[rows, columns]
        is_better = (scores > self.scores[query_idx, -1]) | (
            ids < self.ids[query_idx, -1]
        )
        accepted = is_better & (ids != self._query_ids[query_idx])
        updated = np.unique(query_idx[accepted])
        k = self.scores.shape[1]
        query_idx = np.append(np.repeat(updated, k), query_idx[accepted])
        ids = np.append(self.ids[updated], ids[accepted])
        scores = np.append(self.scores[updated], scores[accepted])
        by_id = np.lexsort((~scores, ids, query_idx))
        prev, curr = by_id[:-1], by_id[1:]
        scores[
            curr[(query_idx[curr] == query_idx[prev]) & (ids[curr] == ids[prev])]
        ] = NO_SCORE
        by_score = np.lexsort((ids, ~scores, query_idx))
        top_k = by_score[
            np.searchsorted(query_idx[by_score], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]
        self._floors[updated] = np.maximum(
            self._floors[updated], self.scores[updated, -1]
        )
