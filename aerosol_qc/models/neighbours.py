"""An exact k-nearest-neighbour join that avoids a cross join and does not require a group to fit in one task.

Candidates are spatially partitioned into tiles. Each query first searches its own tile to get an upper bound on its
k-th distance, then searches only the other tiles within that bound. Ties are broken by earliest hour, then by lowest
station code.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from aerosol_qc.models.points import GROUP, Points, Shards, coordinates, sort_by_time
from aerosol_qc.models.search import OwnedPoints, nearest_in_batch
from aerosol_qc.models.tiling import TILE_KEY, Tiling
from aerosol_qc.operators.ranking import top_k
from aerosol_qc.session import materialize
from aerosol_qc.species import HOUR_KEY, STATION, TIME

TILE_ROWS = 200_000


def kth_squared_distance(k: int) -> Column:
    """Return the squared distance to the k-th entry of `neighbours`, or null if there are fewer than k."""
    return F.get("neighbours", k - 1)["squared_distance"]


@dataclass(frozen=True)
class NeighbourSearch:
    """A kNN search that adds `neighbours`: up to k structs of `squared_distance`, hour and station, nearest first.

    Candidates that match the query on all `exclude` columns are skipped: use station and hour to exclude the query
    itself, or station alone to exclude all rows from its station. A candidate's `carry` columns are added to its struct.
    """

    k: int
    exclude: Sequence[str] = ()
    carry: Sequence[str] = ()

    def among(self, points: Points) -> DataFrame:
        """Find each point's neighbours within its own group, reusing any precomputed by `shared`."""
        if "neighbours" in points.rows.columns:
            return points.rows.withColumn(
                "neighbours", F.slice("neighbours", 1, self.k)
            )
        return points.by_size(
            small=lambda group: self.search_batch(group, group),
            schema=self._schema(points.rows, points.rows),
            large=lambda large: self.join(large.rows, large.rows),
        )

    def shared(self, large: Points) -> Points:
        """Materialize large groups with their neighbours, for reuse by searches that differ only by a smaller k."""
        rows = materialize(self.join(large.rows, large.rows))
        return replace(large, rows=rows, large_rows=rows)

    def join(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Find each query's neighbours among the candidates in its group. Both inputs are scanned several times."""
        candidates = candidates.select(
            *dict.fromkeys([GROUP, *HOUR_KEY, "point", *self.carry])
        )
        if (
            candidates.groupBy(GROUP)
            .count()
            .filter(F.col("count") > TILE_ROWS)
            .isEmpty()
        ):
            return self._search(queries, candidates, [GROUP])
        return self._join_by_tiles(queries, candidates)

    def _join_by_tiles(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        # Duplicate points cannot be split across tiles, and a stuck instrument can produce any number of them.
        # Keep only the earliest, since they win distance ties.
        tiling = Tiling.of(
            materialize(self._earliest(candidates, [GROUP, "point"])),
            max(TILE_ROWS, 4 * self.k),
        )
        same_tile_results = materialize(
            self._search(materialize(tiling.locate(queries)), tiling.points, TILE_KEY)
        )
        bounded_queries = self._with_reach(same_tile_results, tiling)
        cross_tile_queries = materialize(
            tiling.cover(bounded_queries, F.col("reach")).filter(
                F.col("tile") != F.col("home")
            )
        )
        cross_tile_results = (
            self._search(cross_tile_queries, tiling.points, TILE_KEY)
            .select(*HOUR_KEY, F.explode("neighbours").alias("neighbour"))
            .transform(top_k, HOUR_KEY, ["neighbour"], self.k)
            .groupBy(*HOUR_KEY)
            .agg(F.collect_list("neighbour").alias("abroad"))
        )
        merged = F.coalesce(
            F.slice(F.sort_array(F.concat("neighbours", "abroad")), 1, self.k),
            "neighbours",
        )
        return same_tile_results.join(
            cross_tile_results, list(HOUR_KEY), "left"
        ).select(*queries.columns, merged.alias("neighbours"))

    def search_batch(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Search one batch of candidates for each query's neighbours, bounded by the `reach` column if present."""
        candidates = sort_by_time(candidates)
        distances = np.zeros((queries.num_rows, 0))
        indices = np.zeros((queries.num_rows, 0), dtype=int)
        if queries.num_rows and candidates.num_rows:
            squared_radius = (
                queries["reach"].to_numpy() if "reach" in queries.column_names else None
            )
            distances, indices = nearest_in_batch(
                *self._with_owners(queries, candidates), self.k, squared_radius
            )
        is_match = indices >= 0
        matches = candidates.select(self._reported).take(indices[is_match])
        matches = matches.add_column(
            0, "squared_distance", pa.array(distances[is_match])
        )
        fields = [column.combine_chunks() for column in matches.columns]
        offsets = np.concatenate([[0], is_match.sum(axis=1).cumsum()]).astype(np.int32)
        neighbours = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, matches.column_names)
        )
        return queries.append_column("neighbours", neighbours)

    @property
    def _reported(self) -> list[str]:
        return [TIME, STATION, *self.carry]

    def _schema(self, queries: DataFrame, candidates: DataFrame) -> StructType:
        candidate_fields = [
            StructField(name, candidates.schema[name].dataType)
            for name in self._reported
        ]
        neighbour_type = StructType(
            [StructField("squared_distance", DoubleType()), *candidate_fields]
        )
        return StructType(
            [*queries.schema, StructField("neighbours", ArrayType(neighbour_type))]
        )

    def _search(
        self, queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return Shards(queries, keys).apply(
            candidates, self.search_batch, self._schema(queries, candidates)
        )

    def _with_reach(self, same_tile_results: DataFrame, tiling: Tiling) -> DataFrame:
        """Replace the same-tile neighbours with `reach`, an upper bound on the squared distance to the true neighbours.

        A query with fewer than k neighbours gets its bound from a small sample of each tile, to avoid a full search of
        every tile.
        """
        squared_radius = kth_squared_distance(self.k)
        results = same_tile_results.select(
            GROUP, *HOUR_KEY, "point", F.col("tile").alias("home"), "neighbours"
        )
        unbounded_queries = results.filter(squared_radius.isNull()).drop("neighbours")
        if not unbounded_queries.isEmpty():
            tile_samples = materialize(self._earliest(tiling.points, TILE_KEY))
            if 2 * tile_samples.count() < tiling.points.count():
                results = results.filter(squared_radius.isNotNull()).unionByName(
                    self.join(unbounded_queries, tile_samples)
                )
        return results.withColumn(
            "reach", F.coalesce(squared_radius, F.lit(float("inf")))
        ).drop("neighbours")

    def _earliest(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Keep the earliest 2k candidates per key, at most k per `exclude` value, so k remain after any exclusion."""
        order_by = [TIME, STATION]
        if self.exclude and set(self.exclude) != set(HOUR_KEY):
            candidates = top_k(
                candidates, [*keys, *self.exclude], order_by, self.k
            ).drop("place")
        return top_k(candidates, keys, order_by, 2 * self.k).drop("place")

    def _with_owners(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[OwnedPoints, OwnedPoints]:
        """Return both batches' points with owner IDs that match exactly when their `exclude` columns match."""
        owner_ids = (
            0 if self.exclude else np.arange(queries.num_rows + candidates.num_rows)
        )
        for name in self.exclude:
            values = np.concatenate(
                [queries[name].to_numpy(), candidates[name].to_numpy()]
            )
            owner_ids = (
                owner_ids * len(values) + np.unique(values, return_inverse=True)[1]
            )
        query_owners, candidate_owners = np.split(owner_ids, [queries.num_rows])
        return OwnedPoints(coordinates(queries), query_owners), OwnedPoints(
            coordinates(candidates), candidate_owners
        )
