"""Fit a k-means model for every group at once.

Each group is initialised from the best clustering of its quantized points, then runs Lloyd's algorithm on all of its
points with the same convergence criterion. Small groups are fitted in a single task (`lloyd`) and large groups with
Spark aggregations; both give the same result. Each group's centres are stored as one flattened array.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.models import lloyd
from aerosol_qc.models.points import GROUP, Points, apply_to_batches, coordinates
from aerosol_qc.operators.joins import Lookup, join_small
from aerosol_qc.session import materialize

CENTRES_SCHEMA = f"{GROUP} bigint, centres array<double>"


def cluster_points(points: Points, k: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the points with their `cluster` and `centre`, and a per-cluster summary with `centre` and `size`.

    Each centre is the mean of its cluster, and clusters are numbered from 0 in the sort order of their centres. A
    group has k clusters unless it has fewer than k distinct points.
    """

    def fit_small_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                GROUP: group[GROUP][:1],
                "centres": [lloyd.fit_centres(coordinates(group), k, seed).ravel()],
            }
        )

    def init_group_centres(cells: pa.Table) -> pa.Table:
        centres = lloyd.init_centres(
            coordinates(cells), cells["weight"].to_numpy(), k, seed
        )
        return pa.table({GROUP: cells[GROUP][:1], "centres": [centres.ravel()]})

    def fit_large_groups(large: Points) -> DataFrame:
        cell = F.transform(
            "point", lambda value: lloyd.round_to_bits(value, lloyd.CELL_BITS)
        ).alias("cell")
        cells = large.rows.groupBy(GROUP, cell).agg(
            F.min("point").alias("point"), F.count("*").alias("weight")
        )
        return _run_lloyd(
            large,
            apply_to_batches(cells, [GROUP], init_group_centres, CENTRES_SCHEMA),
            k,
        )

    centres = points.by_size(fit_small_group, CENTRES_SCHEMA, fit_large_groups)
    assigned = join_small(points.rows, centres, [GROUP]).withColumn(
        "_cell", _nearest_centre("centres", k, points.dimensions)
    )
    clusters = materialize(
        assigned.groupBy(GROUP, "_cell")
        .agg(_centroid(points.dimensions).alias("centre"), F.count("*").alias("size"))
        .withColumn(
            "cluster",
            F.row_number().over(Window.partitionBy(GROUP).orderBy("centre")) - 1,
        )
    )
    members = join_small(
        assigned.drop("centres"), clusters.drop("size"), [GROUP, "_cell"]
    )
    return members.drop("_cell"), clusters.drop("_cell")


def squared_distances_to(centres_col: str, k: int, dimensions: int) -> Column:
    """Return an array of squared distances from `point` to k flattened centres, with nulls for missing centres."""

    def squared_diff_sql(centre: int, axis: int) -> str:
        difference = (
            f"(point[{axis}] - get({centres_col}, {centre * dimensions + axis}))"
        )
        return f"{difference} * {difference}"

    distance_exprs = [
        " + ".join(squared_diff_sql(centre, axis) for axis in range(dimensions))
        for centre in range(k)
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre(centres_col: str, k: int, dimensions: int) -> Column:
    distances = squared_distances_to(centres_col, k, dimensions)
    return F.array_position(distances, F.array_min(distances))


def _centroid(dimensions: int) -> Column:
    """Return an aggregate expression for the mean point, matching `lloyd.cluster_means`."""
    axes = [F.col("point")[axis] for axis in range(dimensions)]
    means = [lloyd.round_to_bits(F.avg(axis), lloyd.CENTRE_BITS) for axis in axes]
    return F.array(
        *[
            F.greatest(F.min(axis), F.least(F.max(axis), mean))
            for axis, mean in zip(axes, means)
        ]
    )


def _run_lloyd(points: Points, initial_centres: DataFrame, k: int) -> DataFrame:
    """Run the distributed equivalent of `lloyd.run_lloyd` on all groups.

    Each iteration checks convergence by comparing assignments under `centres` and `proposed`, then updates both.
    """
    has_converged = F.col("are_means") & (
        F.col("moved_share") <= lloyd.CONVERGENCE_TOLERANCE
    )
    next_centres = F.slice(F.concat("means", "spares"), 1, k * points.dimensions)
    active = materialize(
        initial_centres.withColumns(
            {"proposed": F.col("centres"), "are_means": F.lit(False)}
        )
    )
    converged = []
    for _ in range(lloyd.MAX_STEPS):
        state = Lookup(active, [GROUP])
        if not state.size:
            return reduce(
                DataFrame.unionByName, converged, active.select(GROUP, "centres")
            )
        step_stats = _lloyd_step(state.join(points.rows, "inner"), k, points.dimensions)
        state_with_stats = materialize(state.join(step_stats, "inner"))
        converged.append(
            state_with_stats.filter(has_converged).select(GROUP, "centres")
        )
        active = state_with_stats.filter(~has_converged).select(
            GROUP,
            F.col("proposed").alias("centres"),
            next_centres.alias("proposed"),
            (
                (F.size("proposed") == F.size("means"))
                & (F.size("means") == F.size(next_centres))
            ).alias("are_means"),
        )
    raise RuntimeError(f"the clusters did not settle in {lloyd.MAX_STEPS} steps")


def _lloyd_step(rows: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Run one iteration of Lloyd's algorithm for each group.

    Return the proposed clusters' `means`, the fraction of points reassigned (`moved_share`), and each cluster's
    farthest point as a candidate for reseeding empty clusters (`spares`).
    """
    distance = F.array_min(squared_distances_to("proposed", k, dimensions))
    cluster_stats = (
        rows.withColumn("cell", _nearest_centre("proposed", k, dimensions))
        .groupBy(GROUP, "cell")
        .agg(
            F.count("*").alias("size"),
            F.count_if(
                F.col("cell") != _nearest_centre("centres", k, dimensions)
            ).alias("moved"),
            _centroid(dimensions).alias("mean"),
            F.max(F.struct(distance.alias("distance"), "point")).alias("farthest"),
        )
    )
    reseed_candidate = F.when(F.col("farthest.distance") > 0, F.col("farthest"))
    return cluster_stats.groupBy(GROUP).agg(
        (F.sum("moved") / F.sum("size")).alias("moved_share"),
        F.flatten(F.sort_array(F.collect_list(F.struct("cell", "mean")))["mean"]).alias(
            "means"
        ),
        F.flatten(
            F.sort_array(F.collect_list(reseed_candidate), asc=False)["point"]
        ).alias("spares"),
    )
