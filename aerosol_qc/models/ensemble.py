"""Threshold outlier scores into labels and combine the labels of multiple detectors by majority vote."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.values import (
    FLOAT_TOLERANCE,
    ColumnOrName,
    nullify_where,
    exceeds_with_tolerance,
    translate,
)
from aerosol_qc.models import detectors, one_class
from aerosol_qc.models.isolation import (
    SAMPLES_PER_TREE,
    TREES,
    IsolationForest,
    isolation_scores,
)
from aerosol_qc.models.neighbours import NeighbourSearch
from aerosol_qc.models.points import (
    GROUP,
    POINT_KEY,
    Points,
    coordinates,
    in_small_group,
    sort_by_time,
)
from aerosol_qc.models.small_group import (
    BAGGING_NEIGHBOURS,
    LOF_NEIGHBOURS,
    NEAREST_NEIGHBOURS,
    SmallGroup,
)
from aerosol_qc.operators.joins import join_small
from aerosol_qc.operators.quantiles import distributed_percentiles
from aerosol_qc.session import materialize, union_concurrently
from aerosol_qc.species import HOUR_KEY, STATION, TIME

# Minimum group size that every detector can score.
MIN_VOTING_POINTS = BAGGING_NEIGHBOURS + 1


class Detector(NamedTuple):
    """A detector's seeded scoring functions (distributed and local) and the fraction of each group to flag."""

    score: Callable[[Points, int], DataFrame]
    score_in_task: Callable[[SmallGroup, int], np.ndarray]
    contamination: float
    neighbours: int = 0


def _make_unseeded_detector(
    score: Callable, score_in_task: Callable, contamination: float, neighbours: int = 0
) -> Detector:
    return Detector(
        lambda points, _: score(points),
        lambda group, _: score_in_task(group),
        contamination,
        neighbours,
    )


DETECTORS = {
    "abod": _make_unseeded_detector(
        detectors.abod_scores, SmallGroup.abod, 0.05, NEAREST_NEIGHBOURS
    ),
    "cblof": Detector(detectors.cblof_scores, SmallGroup.cblof, 0.05),
    "feature_bagging": Detector(
        lambda points, seed: detectors.feature_bagging_scores(
            points, detectors.sample_feature_subsets(points.dimensions, seed)
        ),
        lambda group, seed: group.feature_bagging(
            detectors.sample_feature_subsets(group.points.shape[1], seed)
        ),
        0.05,
        BAGGING_NEIGHBOURS,
    ),
    "hbos": _make_unseeded_detector(detectors.hbos_scores, SmallGroup.hbos, 0.05),
    "isolation_forest": Detector(
        isolation_scores,
        lambda group, seed: IsolationForest(
            group.points, TREES, SAMPLES_PER_TREE, np.random.default_rng(seed)
        ).scores(group.points),
        0.05,
    ),
    "knn_distance": _make_unseeded_detector(
        detectors.knn_distance_scores, SmallGroup.knn_distance, 0.05, NEAREST_NEIGHBOURS
    ),
    "pca": _make_unseeded_detector(detectors.pca_scores, SmallGroup.pca, 0.1),
    "one_class_svm": _make_unseeded_detector(
        lambda points: one_class.one_class_scores(
            points.in_groups_of(MIN_VOTING_POINTS)
        ),
        lambda group: one_class.score_group(group.points),
        0.1,
    ),
    "lof": _make_unseeded_detector(
        detectors.lof_scores, SmallGroup.lof, 0.1, LOF_NEIGHBOURS
    ),
}


def get_detectors(names: Sequence[str]) -> dict[str, Detector]:
    """Look up built-in detectors by name."""
    if not names or not set(names) <= set(DETECTORS):
        raise ValueError(
            f"choose detectors from {', '.join(DETECTORS)}, not {list(names)}"
        )
    return {name: DETECTORS[name] for name in names}


def _with_labels(
    scores: DataFrame, points: Points, contaminations: Mapping[str, float]
) -> DataFrame:
    """Add a `label` column: 1 for the highest scores per group and `detector`, and 0 otherwise (including nulls).

    Small groups compute their percentile threshold with a window function. Large groups use distributed percentile
    selection, which scans the scores multiple times.
    """
    keys = [GROUP, "detector"]
    quantiles = sorted({1 - rate for rate in contaminations.values()})
    threshold_index = translate(
        "detector",
        {name: quantiles.index(1 - rate) for name, rate in contaminations.items()},
    )

    def apply_thresholds(df: DataFrame, thresholds: Column) -> DataFrame:
        label = F.when(
            exceeds_with_tolerance("score", F.get("thresholds", threshold_index)), 1
        ).otherwise(0)
        return df.withColumn("thresholds", thresholds).select(
            *scores.columns, label.alias("label")
        )

    window_thresholds = F.percentile("score", quantiles).over(Window.partitionBy(*keys))
    small_groups_df = apply_thresholds(
        scores.filter(in_small_group()).repartition(GROUP), window_thresholds
    )
    if not points.has_large_groups:
        return small_groups_df
    large_groups_df = scores.filter(~in_small_group())
    quantile_by_column = {
        f"threshold{i}": quantile for i, quantile in enumerate(quantiles)
    }
    large_groups_df = join_small(
        large_groups_df,
        distributed_percentiles(large_groups_df, keys, "score", quantile_by_column),
        keys,
    )
    return small_groups_df.unionByName(
        apply_thresholds(large_groups_df, F.array(*quantile_by_column))
    )


def find_outliers(points: Points, name: str, seed: int) -> DataFrame:
    """Score points with a built-in detector and set `label` to 1 for the top `contamination` fraction of each group."""
    detector = DETECTORS[name]
    scores = detector.score(points, seed).withColumn("detector", F.lit(name))
    scores = materialize(scores) if points.has_large_groups else scores
    return _with_labels(scores, points, {name: detector.contamination}).drop(
        GROUP, "group_size", "detector"
    )


def _label_locally(
    batch: pa.Table, ensemble: Mapping[str, Detector], seed: int
) -> pa.Table:
    table = sort_by_time(batch)
    group = SmallGroup(
        coordinates(table), max(detector.neighbours for detector in ensemble.values())
    )
    for name, detector in ensemble.items():
        scores = detector.score_in_task(group, seed)
        threshold = (
            np.nan
            if np.isnan(scores).all()
            else np.nanquantile(scores, 1 - detector.contamination)
        )
        table = table.append_column(
            name,
            [(scores - threshold > FLOAT_TOLERANCE * abs(threshold)).astype(np.int32)],
        )
    return table.select([*HOUR_KEY, *ensemble])


def _label_distributed(
    large_groups: Points, ensemble: Mapping[str, Detector], seed: int
) -> DataFrame:
    """Label large groups. The detectors are independent, so they are fitted concurrently and thresholded together."""
    points_with_neighbours = large_groups
    if max_neighbours := max(detector.neighbours for detector in ensemble.values()):
        points_with_neighbours = NeighbourSearch(
            max_neighbours, exclude=HOUR_KEY, carry=["point"]
        ).shared(large_groups)

    def run_detector(name: str) -> DataFrame:
        scores = ensemble[name].score(
            points_with_neighbours if ensemble[name].neighbours else large_groups, seed
        )
        return materialize(
            scores.select(*POINT_KEY, F.lit(name).alias("detector"), "score")
        )

    scores = union_concurrently(large_groups.rows.sparkSession, run_detector, ensemble)
    labels = _with_labels(
        scores,
        large_groups,
        {name: detector.contamination for name, detector in ensemble.items()},
    )
    columns = [
        F.max(F.when(F.col("detector") == name, F.col("label"))).alias(name)
        for name in ensemble
    ]
    return labels.groupBy(*HOUR_KEY).agg(*columns)


def vote(points: Points, ensemble: Mapping[str, Detector], seed: int) -> DataFrame:
    """Return one label column per detector, their sum as `votes`, and `outlier` set to 1 on a strict majority.

    Groups with fewer than `MIN_VOTING_POINTS` points are skipped. The detectors share one nearest-neighbour search.
    """
    labels = points.in_groups_of(MIN_VOTING_POINTS).by_size(
        small=lambda group: _label_locally(group, ensemble, seed),
        schema=", ".join(
            [
                f"{STATION} bigint, {TIME} timestamp_ntz",
                *[f"{name} int" for name in ensemble],
            ]
        ),
        large=lambda large_groups: _label_distributed(large_groups, ensemble, seed),
    )
    votes = sum(map(F.col, ensemble))
    return labels.withColumns(
        {"votes": votes, "outlier": (2 * votes > len(ensemble)).cast("int")}
    )


def labels_by_detector(
    points: Points, ensemble: Mapping[str, Detector], seed: int
) -> DataFrame:
    """Return the labels from `vote`, unpivoted to one row per point and `detector`."""
    return vote(points, ensemble, seed).unpivot(
        list(HOUR_KEY), list(ensemble), "detector", "label"
    )


def mask_outliers(value: ColumnOrName, mask_unscored: bool) -> Column:
    """Set `value` to null for hours flagged as `outlier` and, if `mask_unscored` is set, for unscored hours."""
    return nullify_where(F.coalesce(F.col("outlier") == 1, F.lit(mask_unscored)), value)
