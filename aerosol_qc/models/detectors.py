"""Outlier detectors. Each returns the keys of the points it can score and a `score`; higher is more anomalous."""

import random
from collections import Counter
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.values import safe_divide
from aerosol_qc.models.kmeans import cluster_points, squared_distances_to
from aerosol_qc.models.neighbours import NeighbourSearch, kth_squared_distance
from aerosol_qc.models.points import (
    GROUP,
    POINT_KEY,
    SCORES_SCHEMA,
    Points,
    coordinates,
    sort_by_time,
    to_scores_table,
)
from aerosol_qc.models.small_group import (
    BAGGING_NEIGHBOURS,
    CLUSTERS,
    HISTOGRAM_BINS,
    HISTOGRAM_SMOOTHING,
    LARGE_CLUSTER_PERCENT,
    LOF_NEIGHBOURS,
    MIN_REACHABILITY_DISTANCE,
    NEAREST_NEIGHBOURS,
    CLUSTER_SIZE_RATIO,
    SmallGroup,
)
from aerosol_qc.operators.joins import Lookup, join_small, with_group_stats
from aerosol_qc.operators.profile import with_bins
from aerosol_qc.operators.regression import MAX_SQUARED_CORRELATION
from aerosol_qc.session import materialize, union_concurrently
from aerosol_qc.species import HOUR_KEY, STATION, TIME


def knn_distance_scores(points: Points, k: int = NEAREST_NEIGHBOURS) -> DataFrame:
    """Score by mean distance to the k nearest neighbours (Angiulli and Pizzuti, 2002). Also returns `kth_distance`."""
    distances = F.transform(
        "neighbours", lambda neighbour: F.sqrt(neighbour["squared_distance"])
    )
    return (
        NeighbourSearch(k, exclude=HOUR_KEY)
        .among(points.in_groups_of(k + 1))
        .select(
            *POINT_KEY,
            (
                F.aggregate(distances, F.lit(0.0), lambda acc, distance: acc + distance)
                / k
            ).alias("score"),
            F.sqrt(kth_squared_distance(k)).alias("kth_distance"),
        )
    )


def abod_scores(points: Points, k: int = NEAREST_NEIGHBOURS) -> DataFrame:
    """Score by the negated variance of the weighted angles between the k nearest neighbours (Kriegel et al., 2008).

    An outlier's neighbours all lie in a similar direction, giving a low variance. Neighbours identical to the point
    are excluded because their angle is undefined. The score is null if fewer than two neighbours remain.
    """
    dot_product_sql = " + ".join(
        f"(a.point[{i}] - point[{i}]) * (b.point[{i}] - point[{i}])"
        for i in range(points.dimensions)
    )
    angles_sql = f"""flatten(transform(others, (a, i) -> transform(slice(others, i + 2, {k}), b ->
                     try_divide({dot_product_sql}, a.squared_distance * b.squared_distance))))"""
    variance_sql = """aggregate(angles, 0D, (total, angle) -> total + angle, total -> aggregate(angles, 0D,
                      (squares, angle) -> squares + pow(angle - total / size(angles), 2)) / size(angles))"""
    angle_range = F.array_max("angles") - F.array_min("angles")
    return (
        NeighbourSearch(k, exclude=HOUR_KEY, carry=["point"])
        .among(points)
        .withColumn(
            "others",
            F.filter("neighbours", lambda neighbour: neighbour["squared_distance"] > 0),
        )
        .withColumn("angles", F.expr(angles_sql))
        .select(
            *POINT_KEY,
            F.when(angle_range == 0, 0.0)
            .when(angle_range > 0, -F.expr(variance_sql))
            .alias("score"),
        )
    )


def lof_scores(points: Points, k: int = LOF_NEIGHBOURS) -> DataFrame:
    """Compute the local outlier factor (Breunig et al., 2000): the k neighbours' mean density over the point's own."""
    return points.in_groups_of(k + 1).by_size(
        small=lambda group: _lof_local(group, k),
        schema=SCORES_SCHEMA,
        large=lambda large_groups: _lof_distributed(large_groups, k),
    )


def _lof_local(group: pa.Table, k: int) -> pa.Table:
    group = sort_by_time(group)
    return to_scores_table(group, SmallGroup(coordinates(group), k).lof(k))


def _lof_distributed(points: Points, k: int) -> DataFrame:
    """Compute LOF using two joins to look up each neighbour's k-distance and density.

    Duplicate points all share the same earliest neighbours, which would skew the joins on those keys. When more than
    k points coincide, their density and score are known constants, so they skip the neighbour lookups.
    """
    neighbours_df = NeighbourSearch(k, exclude=HOUR_KEY).among(points)
    neighbours_df = materialize(
        neighbours_df.select(
            *POINT_KEY, "neighbours", kth_squared_distance(k).alias("squared_radius")
        )
    )
    has_zero_radius = F.col("squared_radius") == 0
    key_aliases = {STATION: "_station", TIME: "_time"}
    duplicates = neighbours_df.filter(has_zero_radius).select(*POINT_KEY)
    edges = (
        neighbours_df.filter(~has_zero_radius)
        .withColumn("other", F.explode("neighbours"))
        .selectExpr(
            *POINT_KEY,
            "other.squared_distance AS squared",
            *[f"other.{name} AS {alias}" for name, alias in key_aliases.items()],
        )
    )

    def average_over_neighbours(
        lookup_df: DataFrame, column: str, value: Column
    ) -> DataFrame:
        neighbour_lookup = Lookup(
            lookup_df.select(*HOUR_KEY, column).withColumnsRenamed(key_aliases),
            list(key_aliases.values()),
        )
        return (
            neighbour_lookup.join(edges)
            .groupBy(*POINT_KEY)
            .agg(F.avg(value).alias("mean"))
        )

    reachability_df = average_over_neighbours(
        neighbours_df, "squared_radius", F.sqrt(F.greatest("squared", "squared_radius"))
    )
    reachability_df = reachability_df.unionByName(
        duplicates.withColumn("mean", F.lit(0.0))
    )
    densities = materialize(
        reachability_df.select(
            *POINT_KEY,
            (1 / (F.col("mean") + MIN_REACHABILITY_DISTANCE)).alias("density"),
        )
    )
    joined_df = average_over_neighbours(densities, "density", F.col("density")).join(
        densities, list(POINT_KEY)
    )
    scores = joined_df.select(*POINT_KEY, safe_divide("mean", "density").alias("score"))
    return scores.unionByName(duplicates.withColumn("score", F.lit(1.0)))


def sample_feature_subsets(dimensions: int, seed: int, count: int = 10) -> Counter:
    """Sample `count` subsets, each with between half and all of the features, and return their frequencies."""
    rng = random.Random(seed)
    sizes = [rng.randint(max(dimensions // 2, 1), dimensions) for _ in range(count)]
    return Counter(tuple(sorted(rng.sample(range(dimensions), size))) for size in sizes)


def feature_bagging_scores(
    points: Points, subset_counts: Counter, k: int = BAGGING_NEIGHBOURS
) -> DataFrame:
    """Average LOF over feature subsets (Lazarevic and Kumar, 2005), scoring each distinct subset only once."""

    def compute_weighted_scores(subset: tuple[int, ...]) -> DataFrame:
        return lof_scores(points.along(subset), k).withColumn(
            "score", F.col("score") * subset_counts[subset] / subset_counts.total()
        )

    weighted_scores = union_concurrently(
        points.rows.sparkSession, compute_weighted_scores, subset_counts
    )
    # Sum in sorted order so that floating-point rounding, and hence ties between duplicate points, is deterministic.
    total_score = F.aggregate(
        F.sort_array(F.collect_list("score")),
        F.lit(0.0),
        lambda acc, score: acc + score,
    )
    return weighted_scores.groupBy(*POINT_KEY).agg(total_score.alias("score"))


def hbos_scores(
    points: Points, bins: int = HISTOGRAM_BINS, smoothing: float = HISTOGRAM_SMOOTHING
) -> DataFrame:
    """Sum the negative log densities of a point's bins (Goldstein and Dengel, 2012), ignoring constant features."""
    features = {f"axis{i}": F.col("point")[i] for i in range(points.dimensions)}
    binned_df = with_bins(
        points.rows.withColumns(features), [GROUP], list(features), bins
    )
    bin_counts = {
        f"{name}_counts": F.array(
            *[F.expr(f"count_if({name}_bin = {b})") for b in range(bins)]
        )
        for name in features
    }
    feature_scores = []
    for name in features:
        bin_fraction = F.get(f"{name}_counts", f"{name}_bin") / F.col("group_size")
        density = safe_divide(
            bin_fraction, (F.col(f"{name}_high") - F.col(f"{name}_low")) / bins
        )
        feature_scores.append(F.coalesce(-F.log2(density + smoothing), F.lit(0.0)))
    return with_group_stats(binned_df, [GROUP], **bin_counts).select(
        *POINT_KEY, sum(feature_scores).alias("score")
    )


def pca_scores(points: Points) -> DataFrame:
    """Sum the squared principal component projections, each divided by its variance (Shyu et al., 2003).

    The sum is the same in any uncorrelated basis, so no eigendecomposition is needed: each feature is scored in turn
    and regressed out of the remaining ones. Scores are null for groups that are too small or rank-deficient.
    """
    axes = range(points.dimensions)
    x = [F.col("point")[i] for i in axes]
    residuals = [F.col(f"offset{i}") for i in axes]
    pairs = list(combinations_with_replacement(axes, 2))
    cov = {(i, j): F.col(f"cov{i}_{j}") for i, j in pairs}
    has_enough_points = F.count("*") > points.dimensions + 1
    df = with_group_stats(
        points.rows,
        [GROUP],
        **{f"mean{i}": F.avg(x[i]) for i in axes},
        **{
            f"variance{i}": F.when(
                has_enough_points & (F.min(x[i]) < F.max(x[i])), F.var_pop(x[i])
            )
            for i in axes
        },
        **{f"cov{i}_{j}": F.covar_pop(x[i], x[j]) for i, j in pairs},
    ).withColumns(
        {"score": F.lit(0.0), **{f"offset{i}": x[i] - F.col(f"mean{i}") for i in axes}}
    )
    for a in axes:
        residual_variance = F.when(
            cov[a, a] >= (1 - MAX_SQUARED_CORRELATION) * F.col(f"variance{a}"),
            cov[a, a],
        )
        df = df.withColumns(
            {
                "score": F.col("score")
                + safe_divide(residuals[a] * residuals[a], residual_variance),
                **{
                    f"offset{i}": residuals[i]
                    - safe_divide(cov[a, i] * residuals[a], residual_variance)
                    for i in axes
                    if i > a
                },
                **{
                    f"cov{i}_{j}": cov[i, j]
                    - safe_divide(cov[a, i] * cov[a, j], residual_variance)
                    for i, j in pairs
                    if i > a
                },
            }
        )
    return df.select(*POINT_KEY, "score")


def cblof_scores(
    points: Points,
    seed: int,
    k: int = CLUSTERS,
    large_percent: int = LARGE_CLUSTER_PERCENT,
    size_drop: int = CLUSTER_SIZE_RATIO,
) -> DataFrame:
    """Score by distance to the nearest large k-means cluster (He, Xu and Deng, 2003). Also returns the point's `cluster`.

    With clusters sorted by descending size, the large clusters end at the first position where (a) they cover
    `large_percent` of the points and (b) the next cluster is at least `size_drop` times smaller. If no position meets
    both conditions, fall back to (a) alone, then (b) alone, and finally treat all clusters as large.
    """
    assignments, clusters = cluster_points(points, k, seed)
    group_window = Window.partitionBy(GROUP)
    size_window = group_window.orderBy(F.col("size").desc(), "cluster")
    ranked_clusters = clusters.withColumns(
        {
            "place": F.row_number().over(size_window),
            "holds_most": F.lead("size").over(size_window).isNotNull()
            & (
                100 * F.sum("size").over(size_window)
                >= large_percent * F.sum("size").over(group_window)
            ),
            "drops": F.col("size") >= size_drop * F.lead("size").over(size_window),
        }
    )
    cutoff_conditions = [
        F.col("holds_most") & F.col("drops"),
        F.col("holds_most"),
        F.col("drops"),
    ]
    cutoff_rank = F.coalesce(
        *[
            F.min(F.when(condition, F.col("place"))).over(group_window)
            for condition in cutoff_conditions
        ],
        F.lit(k),
    )
    large_clusters = (
        ranked_clusters.withColumn("last_large", cutoff_rank)
        .filter(F.col("place") <= F.col("last_large"))
        .groupBy(GROUP)
        .agg(F.flatten(F.collect_list("centre")).alias("large_centres"))
    )
    distance = F.sqrt(
        F.array_min(squared_distances_to("large_centres", k, points.dimensions))
    )
    return join_small(assignments, large_clusters, [GROUP]).select(
        *POINT_KEY, "cluster", distance.alias("score")
    )
