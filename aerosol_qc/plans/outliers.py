"""Unsupervised outlier detection on ions and carbon: individual detectors, ensembles and network-wide analyses.

Ion features are acid equivalents and ammonium. Carbon features are organic and elemental carbon, excluding each
station's few extreme hours. Both come from complete hours, are unscaled, and are scored per station unless pooled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.chemistry import acid_equivalents, total_mass
from aerosol_qc.functions.rules import carbon_label
from aerosol_qc.functions.values import safe_divide
from aerosol_qc.models.detectors import sample_feature_subsets
from aerosol_qc.models.ensemble import (
    DETECTORS,
    mask_outliers,
    find_outliers,
    labels_by_detector,
    get_detectors,
    vote,
)
from aerosol_qc.models.kmeans import cluster_points
from aerosol_qc.models.metrics import confusion_counts
from aerosol_qc.models.points import Points
from aerosol_qc.operators.checks import drop_extreme_carbon
from aerosol_qc.operators.moments import symmetrize_moments, pairwise_moments, pearson
from aerosol_qc.session import output_folder
from aerosol_qc.sources.tables import read_complete, read_series, write_table
from aerosol_qc.species import CARBON, CARBON_VIEW, HOUR_KEY, ION_VIEW, SNA, STATION

__all__ = [
    "abod_outliers",
    "cblof_outliers",
    "feature_bagging_outliers",
    "hbos_outliers",
    "isolation_forest_outliers",
    "knn_distance_outliers",
    "pca_outliers",
    "one_class_svm_outliers",
    "lof_outliers",
    "ion_outlier_ensemble",
    "carbon_outlier_ensemble",
    "imputation_partners",
    "detector_rule_agreement",
    "network_knn_outliers",
    "network_carbon_clusters",
]

SEED = 42
ALL_DETECTORS = tuple(DETECTORS)
UNSEEDED_DETECTORS = ("abod", "hbos", "knn_distance", "pca", "lof")


def _ion_points(spark: SparkSession, data_dir: str) -> Points:
    return Points.of(
        read_complete(spark, data_dir, ION_VIEW), [acid_equivalents(), "nh4"]
    )


def _carbon_points(spark: SparkSession, data_dir: str, pooled: bool = False) -> Points:
    rows = drop_extreme_carbon(read_complete(spark, data_dir, CARBON_VIEW))
    return Points.of(rows, CARBON, pooled, keep=[carbon_label().alias("breaks_rules")])


def abod_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's ion hours with angle-based outlier detection (ABOD) over their nearest neighbours."""
    return find_outliers(_ion_points(spark, data_dir), "abod", SEED)


def cblof_outliers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Cluster each station's carbon hours and score them by distance to the large clusters (CBLOF)."""
    return find_outliers(_carbon_points(spark, data_dir), "cblof", seed)


def feature_bagging_outliers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Average the local outlier factors of each station's ion hours over ten random subsets of the two features."""
    points = _ion_points(spark, data_dir)
    subset_counts = sample_feature_subsets(points.dimensions, seed)
    subsets = {"n_both": (0, 1), "n_acid": (0,), "n_nh4": (1,)}
    count_cols = [
        F.lit(subset_counts[axes]).alias(name) for name, axes in subsets.items()
    ]
    return find_outliers(points, "feature_bagging", seed).select(
        *HOUR_KEY, *count_cols, "score", "label"
    )


def hbos_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram-based outlier score (HBOS) for each station's carbon hours."""
    return find_outliers(_carbon_points(spark, data_dir), "hbos", SEED)


def isolation_forest_outliers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Score each station's carbon hours by their path length in an isolation forest."""
    return find_outliers(_carbon_points(spark, data_dir), "isolation_forest", seed)


def knn_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's carbon hours by the mean distance to their five nearest neighbours."""
    return find_outliers(_carbon_points(spark, data_dir), "knn_distance", SEED)


def pca_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's ion hours by their variance-weighted distance along the principal components."""
    return find_outliers(_ion_points(spark, data_dir), "pca", SEED)


def one_class_svm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's carbon hours by how far they fall outside a one-class SVM's decision boundary."""
    return find_outliers(_carbon_points(spark, data_dir), "one_class_svm", SEED)


def lof_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's ion hours by their local outlier factor."""
    return find_outliers(_ion_points(spark, data_dir), "lof", SEED)


def ion_outlier_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detectors: Sequence[str] = ALL_DETECTORS,
    seed: int = SEED,
    mask_unscored: bool = True,
) -> DataFrame:
    """Run the voting ensemble on each station's ion hours and retain the SNA total only for inliers.

    Writes the hourly results to `ion_votes`, and each station's inlier fraction to `ion_kept_share`.
    """
    folder = output_folder(spark, output_dir)
    votes = vote(_ion_points(spark, data_dir), get_detectors(detectors), seed)
    hours = (
        read_series(spark, data_dir, SNA)
        .join(votes, list(HOUR_KEY), "left")
        .withColumn("sna", total_mass(SNA))
    )
    masked = hours.select(
        *votes.columns, "sna", mask_outliers("sna", mask_unscored).alias("sna_checked")
    )
    result = write_table(masked, folder, "ion_votes")
    station_counts = result.groupBy(STATION).agg(
        F.count("*").alias("n_hours"),
        F.count("outlier").alias("n_scored"),
        F.count_if(F.col("outlier") == 0).alias("n_kept"),
    )
    write_table(
        station_counts.withColumn("kept_share", safe_divide("n_kept", "n_scored")),
        folder,
        "ion_kept_share",
    )
    return result


def carbon_outlier_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detectors: Sequence[str] = ALL_DETECTORS,
    seed: int = SEED,
    mask_unscored: bool = False,
) -> DataFrame:
    """Run the voting ensemble on each station's carbon hours and mask elemental carbon for outliers.

    Writes the hourly results to `carbon_votes`.
    """
    points = _carbon_points(spark, data_dir)
    hours = points.rows.select(
        *HOUR_KEY,
        *[F.col("point")[axis].alias(name) for axis, name in enumerate(CARBON)],
    )
    with_votes = hours.join(
        vote(points, get_detectors(detectors), seed), list(HOUR_KEY), "left"
    )
    masked = with_votes.withColumn("ec_checked", mask_outliers("ec", mask_unscored))
    return write_table(masked, output_folder(spark, output_dir), "carbon_votes")


def imputation_partners(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """For each ion and particle mass, rank the other measures by Pearson correlation, excluding ensemble outliers."""
    inliers = vote(_ion_points(spark, data_dir), DETECTORS, seed).filter(
        F.col("outlier") == 0
    )
    hours = read_complete(spark, data_dir, ION_VIEW).join(
        inliers, list(HOUR_KEY), "left_semi"
    )
    pairs = symmetrize_moments(pairwise_moments(hours, ION_VIEW))
    corr_df = pairs.select(
        STATION,
        F.col("x").alias("measure"),
        F.col("y").alias("partner"),
        "n",
        pearson().alias("r"),
    )
    rank_window = Window.partitionBy(STATION, "measure").orderBy(
        F.round("r", 9).desc_nulls_last(), "partner"
    )
    return corr_df.withColumn("place", F.row_number().over(rank_window))


def detector_rule_agreement(
    spark: SparkSession,
    data_dir: str,
    detectors: Sequence[str] = UNSEEDED_DETECTORS,
    seed: int = SEED,
) -> DataFrame:
    """Compute a confusion matrix against the carbon rule labels for each station and detector."""
    points = _carbon_points(spark, data_dir)
    predictions = labels_by_detector(
        points, get_detectors(detectors), seed
    ).withColumnRenamed("label", "prediction")
    labelled = predictions.join(
        points.rows.select(*HOUR_KEY, F.col("breaks_rules").alias("label")),
        list(HOUR_KEY),
    )
    counts = confusion_counts(
        ["n_both", "n_detector_only", "n_rules_only", "n_neither"]
    )
    return labelled.groupBy(STATION, "detector").agg(*counts)


def network_knn_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect network-wide carbon outliers using exact k-nearest-neighbour distances."""
    return find_outliers(
        _carbon_points(spark, data_dir, pooled=True), "knn_distance", SEED
    ).drop("kth_distance")


def network_carbon_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on all stations' carbon hours as a shared baseline; write centres and sizes to `carbon_clusters`."""
    assignments, clusters = cluster_points(
        _carbon_points(spark, data_dir, pooled=True), k, seed
    )
    point, centre = F.col("point"), F.col("centre")
    centre_cols = [
        centre[axis].alias(f"centre_{name}") for axis, name in enumerate(CARBON)
    ]
    write_table(
        clusters.select("cluster", *centre_cols, "size"),
        output_folder(spark, output_dir),
        "carbon_clusters",
    )
    distance = F.hypot(point[0] - centre[0], point[1] - centre[1])
    return assignments.select(
        *HOUR_KEY, "cluster", *centre_cols, distance.alias("distance")
    )
