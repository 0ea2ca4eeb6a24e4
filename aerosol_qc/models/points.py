"""Utilities for representing station-hours as feature vectors and processing them with NumPy in bounded batches.

A points DataFrame contains the station, the hour, the feature array `point`, and the `group` that identifies its
model. The group is the station code, or a constant when the whole network shares one model.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosol_qc.functions.values import ColumnOrName
from aerosol_qc.operators import groups
from aerosol_qc.operators.joins import Lookup
from aerosol_qc.session import materialize, shuffle_partitions
from aerosol_qc.species import HOUR_KEY, STATION, TIME

GROUP = "group"
POINT_KEY = (GROUP, "group_size", *HOUR_KEY)
SCORES_SCHEMA = f"{GROUP} bigint, group_size bigint, {STATION} bigint, {TIME} timestamp_ntz, score double"

# Minimum and maximum target rows per shard. Shards stay small while that improves parallelism, then grow to the maximum.
SHARD_ROWS = (10_000, 200_000)


def as_points(
    rows: DataFrame,
    features: Sequence[ColumnOrName],
    pooled: bool = False,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Build a points DataFrame from station-hours. The input must have no missing features."""
    group = F.lit(0).cast("bigint") if pooled else F.col(STATION)
    return rows.select(
        group.alias(GROUP), *HOUR_KEY, F.array(*features).alias("point"), *keep
    )


def in_small_group() -> Column:
    return F.col("group_size") <= groups.SMALL_GROUP_ROWS


@dataclass(frozen=True)
class Points:
    """A materialized points DataFrame with a `group_size` column, reusable across models.

    Points in large groups, if any, are also materialized separately because they are scanned many times.
    """

    rows: DataFrame
    large_rows: DataFrame | None
    dimensions: int
    largest_group: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[ColumnOrName],
        pooled: bool = False,
        keep: Sequence[ColumnOrName] = (),
    ) -> "Points":
        points = materialize(as_points(rows, features, pooled, keep))
        sizes = Lookup.stored(
            points.groupBy(GROUP).agg(F.count("*").alias("group_size")), [GROUP]
        )
        min_size, max_size = (
            size or 0
            for size in sizes.table.agg(
                F.min("group_size"), F.max("group_size")
            ).first()
        )
        with_sizes = sizes.join(points)
        if max_size <= groups.SMALL_GROUP_ROWS:
            return cls(with_sizes, None, len(features), max_size)
        large_rows = (
            with_sizes
            if min_size > groups.SMALL_GROUP_ROWS
            else materialize(with_sizes.filter(~in_small_group()))
        )
        return cls(with_sizes, large_rows, len(features), max_size)

    @property
    def has_large_groups(self) -> bool:
        return self.large_rows is not None

    def in_groups_of(self, min_size: int) -> "Points":
        return self._changed(lambda rows: rows.filter(F.col("group_size") >= min_size))

    def in_large_groups(self) -> "Points":
        return replace(self, rows=self.large_rows)

    def along(self, axes: Sequence[int]) -> "Points":
        """Project the points onto `axes`, dropping any precomputed `neighbours` that the projection invalidates."""
        if list(axes) == list(range(self.dimensions)):
            return self
        point = F.array(*[F.col("point")[axis] for axis in axes])
        projected = self._changed(
            lambda rows: rows.withColumn("point", point).drop("neighbours")
        )
        return replace(projected, dimensions=len(axes))

    def by_size(
        self,
        small: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
        large: Callable[["Points"], DataFrame],
    ) -> DataFrame:
        """Apply `small` to each small group in one task and `large` to the rest. The two must give the same results."""
        result = apply_to_batches(
            self.rows.filter(in_small_group()), [GROUP], small, schema
        )
        return (
            result.unionByName(large(self.in_large_groups()))
            if self.has_large_groups
            else result
        )

    def _changed(self, transform: groups.Transform) -> "Points":
        large_rows = transform(self.large_rows) if self.has_large_groups else None
        return replace(self, rows=transform(self.rows), large_rows=large_rows)


def hash_bucket(num_buckets: ColumnOrName, seed: int = 0) -> Column:
    """Hash each station-hour to a deterministic bucket from 0 to `num_buckets` - 1."""
    return F.pmod(F.xxhash64(F.lit(seed), TIME, STATION), num_buckets)


def _repartition_and_group(rows: DataFrame, keys: Sequence[str]):
    """Group by `keys` with an explicit partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys)


def apply_to_batches(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `function` to each key's rows as an Arrow table. The caller must choose keys that bound the batch size."""
    return _repartition_and_group(rows, keys).applyInArrow(
        lambda batch: function(batch), schema
    )


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Apply `function` to each cogroup. Either side may be empty, and the keys must bound the size of both."""
    return (
        _repartition_and_group(left, keys)
        .cogroup(_repartition_and_group(right.toDF(*right.columns), keys))
        .applyInArrow(function, schema)
    )


class Shards:
    """Materialized station-hours, with each key's rows split into shards of bounded size."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        key_counts = rows.groupBy(*keys).count()
        total_rows, max_key_rows = key_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        shard_size = int(
            np.clip(
                (total_rows or 0) // shuffle_partitions(rows.sparkSession), *SHARD_ROWS
            )
        )
        self.most_per_key = -(-(max_key_rows or 0) // shard_size)
        self._rows = rows
        if self.most_per_key > 1:
            shard_counts = key_counts.filter(F.col("count") > shard_size).select(
                *keys, F.ceil(F.col("count") / shard_size).alias("_shards")
            )
            self._split_keys = Lookup.stored(shard_counts, keys)

    def apply(
        self,
        side_input: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Call `function(shard, side_batch)` on every shard.

        Each key's side input, such as a model, is replicated to all of its shards and must be bounded in size.
        The side input is repartitioned first so that no single task does all the replication.
        """
        rows = self._rows
        side_input = side_input.toDF(*side_input.columns)
        if self.most_per_key <= 1:
            rows = rows.withColumn("_shard", F.lit(0))
            side_input = side_input.withColumn("_shard", F.lit(0))
        else:
            num_shards = F.coalesce("_shards", F.lit(1))
            repartitioned = side_input.repartition(F.xxhash64(*side_input.columns))
            rows = (
                self._split_keys.join(rows)
                .withColumn("_shard", hash_bucket(num_shards))
                .drop("_shards")
            )
            side_input = self._split_keys.join(repartitioned).withColumn(
                "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
            )
        cogrouped = _repartition_and_group(rows, [*self.keys, "_shard"]).cogroup(
            _repartition_and_group(side_input.drop("_shards"), [*self.keys, "_shard"])
        )
        return cogrouped.applyInArrow(
            lambda shard, side_batch: function(
                shard.drop("_shard"), side_batch.drop("_shard")
            ),
            schema,
        )


def coordinates(batch: pa.Table) -> np.ndarray:
    """Convert the `point` column of a non-empty batch to a matrix with one row per point."""
    return pc.list_flatten(batch["point"]).to_numpy().reshape(batch.num_rows, -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def sort_by_time(batch: pa.Table) -> pa.Table:
    """Sort a batch by time, then station.

    Spark does not guarantee row order, so sorting makes seeded operations and tie-breaking deterministic.
    """
    return batch.sort_by([(TIME, "ascending"), (STATION, "ascending")])


def to_scores_table(batch: pa.Table, scores: np.ndarray) -> pa.Table:
    """Combine a batch's key columns and `scores` into a table matching `SCORES_SCHEMA`."""
    return batch.select(POINT_KEY).append_column("score", pa.array(scores))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between `left` and `right`, summing in axis order."""
    total = np.zeros((len(left), len(right)))
    for axis in range(left.shape[1]):
        difference = np.subtract.outer(left[:, axis], right[:, axis])
        total += np.square(difference, out=difference)
    return total
