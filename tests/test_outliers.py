"""Test outlier jobs against brute-force references on stations that are small, constant, or split across tasks."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aerosol_qc.models import lloyd, one_class
from aerosol_qc.models.detectors import sample_feature_subsets, pca_scores
from aerosol_qc.models.points import Points
from aerosol_qc.plans import outliers
from aerosol_qc.plans.definitions import load_sql_definitions
from aerosol_qc.sources.tables import read_complete
from aerosol_qc.species import CARBON_VIEW, ION_VIEW
from tests import brute_force, made_up
from tests.brute_force import (
    to_hourly_pandas,
    carbon_points,
    ion_points,
    labels,
    score_per_station,
)
from tests.comparing import assert_same_rows, run_sql


def assert_scores(
    result: pd.DataFrame, expected_scores: pd.Series, contamination: float
) -> None:
    assert result.index.equals(expected_scores.index)
    assert_allclose(result["score"], expected_scores, rtol=1e-7, atol=1e-12)
    assert_array_equal(result["label"], labels(expected_scores, contamination))


def feature_bagging_scores(points: np.ndarray) -> np.ndarray:
    subset_counts = sample_feature_subsets(2, outliers.SEED)
    return (
        sum(
            count * brute_force.lof(points[:, features], 35)
            for features, count in subset_counts.items()
        )
        / 10
    )


def assert_k_means(points: pd.DataFrame, clusters: pd.Series) -> pd.DataFrame:
    """Assert that the cluster assignments are a k-means solution and return the centroids."""
    centroids = points.groupby(clusters).mean()
    assert list(centroids.index) == list(range(min(8, len(points.drop_duplicates()))))
    nearest = brute_force.squared_distances(
        points.to_numpy(), centroids.to_numpy()
    ).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.99
    return centroids


def test_knn_distance(spark, odd_dir, group_layout):
    result = to_hourly_pandas(outliers.knn_distance_outliers(spark, odd_dir))
    points = carbon_points(odd_dir)
    assert_scores(result, score_per_station(points, brute_force.knn_distance, 6), 0.05)
    kth_distances = score_per_station(
        points, lambda group: brute_force.nearest_neighbours(group, 5)[0][:, -1], 6
    )
    assert_allclose(result["kth_distance"], kth_distances)


def test_abod(spark, odd_dir, group_layout):
    scores = score_per_station(ion_points(odd_dir), brute_force.abod)
    assert scores.isna().any() and (scores == 0).any()
    assert_scores(
        to_hourly_pandas(outliers.abod_outliers(spark, odd_dir)), scores, 0.05
    )


def test_lof(spark, odd_dir, group_layout):
    scores = score_per_station(ion_points(odd_dir), brute_force.lof, 21)
    assert_scores(to_hourly_pandas(outliers.lof_outliers(spark, odd_dir)), scores, 0.1)


def test_feature_bagging(spark, odd_dir, group_layout):
    result = to_hourly_pandas(outliers.feature_bagging_outliers(spark, odd_dir))
    subset_counts = sample_feature_subsets(2, outliers.SEED)
    assert (
        result[["n_both", "n_acid", "n_nh4"]]
        == [subset_counts[0, 1], subset_counts[0,], subset_counts[1,]]
    ).all(axis=None)
    assert_scores(
        result, score_per_station(ion_points(odd_dir), feature_bagging_scores, 36), 0.05
    )


def test_half_of_sampled_subsets_contain_both_features():
    subset_counts = sample_feature_subsets(2, seed=1, count=4000)
    assert_allclose(
        [subset_counts[0, 1], subset_counts[0,], subset_counts[1,]],
        [2000, 1000, 1000],
        rtol=0.1,
    )


def test_isolation_forest_approximates_larger_reference_forest(
    spark, odd_dir, group_layout
):
    result = to_hourly_pandas(outliers.isolation_forest_outliers(spark, odd_dir))
    error = (
        result["score"]
        - score_per_station(
            carbon_points(odd_dir), brute_force.isolation_forest_scores, 2
        )
    ).abs()
    assert error.notna().all() and error.max() < 0.1 and error.mean() < 0.02
    assert_array_equal(result["label"], labels(result["score"], 0.05))


def test_one_class_svm_recall_against_exact_solver(spark, odd_dir, group_layout):
    result = to_hourly_pandas(outliers.one_class_svm_outliers(spark, odd_dir))
    points = carbon_points(odd_dir)
    exact_labels = labels(score_per_station(points, brute_force.one_class_svm, 36), 0.1)
    assert (
        result.index.equals(exact_labels.index) and np.isfinite(result["score"]).all()
    )
    assert result["label"][exact_labels == 1].mean() >= 0.9
    assert (
        result.join(points)
        .groupby(["stationcode", "oc", "ec"])["score"]
        .nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize("spread", [1, 5])
def test_one_class_svm_recall_on_large_dispersed_sample(spread):
    rng = np.random.default_rng(0)
    points = (
        spread
        * rng.lognormal(0, 0.6, (3000, 1))
        * rng.lognormal([2, 0.7], 0.3, (3000, 2))
    )
    scores, exact_scores = (
        pd.Series(score_fn(points))
        for score_fn in (one_class.score_group, brute_force.one_class_svm)
    )
    assert (
        brute_force.label_outliers(scores, 0.1)[
            brute_force.label_outliers(exact_scores, 0.1) == 1
        ].mean()
        >= 0.99
    )


def test_one_class_svm_fits_many_cells_in_bounded_batches(
    spark, tmp_path, split_groups, monkeypatch
):
    series_rows = [
        *made_up.generate_series_rows(1, range(500), 0),
        *made_up.generate_series_rows(2, range(150), 1),
    ]
    data_dir = made_up.write_tables(tmp_path, station_series=series_rows)
    apply_to_batches = one_class.apply_to_batches
    single_task_result = to_hourly_pandas(
        outliers.one_class_svm_outliers(spark, data_dir)
    )

    def apply_to_bounded_batches(df, keys, function, schema):
        assert all(size <= 205 for *_, size in df.groupBy(*keys).count().collect())
        return apply_to_batches(df, keys, function, schema)

    split_groups()
    monkeypatch.setattr(one_class, "CELLS_PER_TASK", 200)
    monkeypatch.setattr(one_class, "apply_to_batches", apply_to_bounded_batches)
    result = to_hourly_pandas(outliers.one_class_svm_outliers(spark, data_dir))
    assert result.index.equals(single_task_result.index)
    assert_allclose(
        result["score"],
        single_task_result["score"],
        atol=3 * one_class.TOLERANCE * single_task_result["score"].max(),
    )
    assert_array_equal(result["label"], single_task_result["label"])

    monkeypatch.setattr(one_class, "PASSES_PER_SHARD", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        outliers.one_class_svm_outliers(spark, data_dir)


def test_distributed_clustering_matches_single_task(spark, tmp_path, split_groups):
    # The second station's points all fall in one coarse grid cell, so its clusters must be split iteratively.
    dense_rows = [
        made_up.line(2, i, pm10=9.0, pm25=8.0, oc=4 + i % 13 / 1e4, ec=1 + i % 7 / 1e5)
        for i in range(200)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        station_series=[*made_up.generate_series_rows(1, range(3000), 0), *dense_rows],
    )
    single_task_result = outliers.cblof_outliers(spark, data_dir).toArrow()
    split_groups()
    assert_same_rows(
        outliers.cblof_outliers(spark, data_dir), single_task_result, tolerance=0
    )
    assert (
        single_task_result.group_by(["stationcode", "cluster"]).aggregate([]).num_rows
        == 16
    )


@pytest.mark.parametrize(
    "module, limit, fit",
    [
        (lloyd, "MAX_STEPS", lambda points: lloyd.fit_centres(points, 8, 0)),
        (one_class, "STEPS_PER_CELL", one_class.score_group),
    ],
)
def test_fit_raises_when_model_does_not_converge(monkeypatch, module, limit, fit):
    monkeypatch.setattr(module, limit, 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit(np.random.default_rng(0).normal(size=(50, 2)))


def test_cblof(spark, odd_dir, group_layout):
    result = to_hourly_pandas(outliers.cblof_outliers(spark, odd_dir))
    scores = []
    for _, points in carbon_points(odd_dir).groupby(level=0):
        clusters = result["cluster"][points.index]
        centroids = assert_k_means(points, clusters)
        sizes = (
            clusters.value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
        )
        cutoffs = range(1, len(sizes))
        coverage_cutoffs = [
            cutoff
            for cutoff in cutoffs
            if 10 * sizes.iloc[:cutoff].sum() >= 9 * len(points)
        ]
        ratio_cutoffs = [
            cutoff
            for cutoff in cutoffs
            if sizes.iloc[cutoff - 1] >= 5 * sizes.iloc[cutoff]
        ]
        cutoff = (
            [cutoff for cutoff in coverage_cutoffs if cutoff in ratio_cutoffs]
            + coverage_cutoffs
            + ratio_cutoffs
            + [len(sizes)]
        )[0]
        sq_distances = brute_force.squared_distances(
            points.to_numpy(), centroids.loc[sizes.index[:cutoff]].to_numpy()
        )
        scores.append(pd.Series(np.sqrt(sq_distances.min(axis=1)), points.index))
    assert_scores(result, pd.concat(scores), 0.05)


def test_network_knn(spark, odd_dir, group_layout):
    result = to_hourly_pandas(outliers.network_knn_outliers(spark, odd_dir))
    points = carbon_points(odd_dir)
    scores = pd.Series(brute_force.knn_distance(points.to_numpy()), points.index)
    assert_allclose(result["score"], scores)
    assert_array_equal(result["label"], brute_force.label_outliers(scores, 0.05))


def test_network_clusters(spark, odd_dir, group_layout, tmp_path):
    result = to_hourly_pandas(
        outliers.network_carbon_clusters(spark, odd_dir, str(tmp_path))
    )
    points = carbon_points(odd_dir)
    centroids = assert_k_means(points, result["cluster"])
    assert centroids["oc"].is_monotonic_increasing
    assert_allclose(
        result[["centre_oc", "centre_ec"]], centroids.loc[result["cluster"]]
    )
    offsets = points - centroids.loc[result["cluster"]].to_numpy()
    assert_allclose(result["distance"], np.linalg.norm(offsets, axis=1), atol=1e-9)
    stored = (
        pd.read_parquet(tmp_path / "carbon_clusters.parquet")
        .set_index("cluster")
        .sort_index()
    )
    assert_array_equal(stored["size"], result["cluster"].value_counts().sort_index())

    rng = np.random.default_rng(0)
    reference_inertias = []
    for _ in range(20):
        reference_centroids = points.drop_duplicates().sample(8, random_state=rng)
        for _ in range(40):
            sq_distances = brute_force.squared_distances(
                points.to_numpy(), reference_centroids.to_numpy()
            )
            reference_centroids = points.groupby(sq_distances.argmin(axis=1)).mean()
        reference_inertias.append(sq_distances.min(axis=1).sum())
    assert (result["distance"] ** 2).sum() <= 1.1 * min(reference_inertias)


@pytest.fixture(scope="module")
def ion_votes(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("votes")
    return (
        to_hourly_pandas(
            outliers.ion_outlier_ensemble(spark, odd_dir, str(output_dir))
        ),
        output_dir,
    )


def test_ion_ensemble_sums_detector_labels(ion_votes, odd_dir):
    result, points = ion_votes[0], ion_points(odd_dir)
    scored = result.dropna(subset="outlier")
    for name, score_fn, contamination in [
        ("abod", brute_force.abod, 0.05),
        ("knn_distance", brute_force.knn_distance, 0.05),
        ("lof", brute_force.lof, 0.1),
        ("feature_bagging", feature_bagging_scores, 0.05),
    ]:
        assert_array_equal(
            scored[name],
            labels(score_per_station(points, score_fn, 36), contamination),
            name,
        )
    assert_array_equal(
        scored["votes"], scored[list(outliers.ALL_DETECTORS)].sum(axis=1, skipna=False)
    )
    assert_array_equal(scored["outlier"], scored["votes"] > 4)
    assert 0 < scored["outlier"].mean() < 0.1


def test_distributed_detector_votes_match_single_task(
    spark, ion_votes, odd_dir, split_groups
):
    split_groups()
    pd.testing.assert_frame_equal(
        to_hourly_pandas(outliers.ion_outlier_ensemble(spark, odd_dir)), ion_votes[0]
    )


def test_ion_ensemble_keeps_only_inlier_values(ion_votes, odd_dir):
    result, output_dir = ion_votes
    assert_allclose(
        result["sna"],
        brute_force.hours(odd_dir, "SELECT stationcode, obs_time, sna FROM hours")[
            "sna"
        ],
    )
    assert_array_equal(
        result["sna_checked"], result["sna"].where(result["outlier"] == 0)
    )
    retention_rates = (
        pd.read_parquet(output_dir / "ion_kept_share.parquet")
        .set_index("stationcode")
        .sort_index()
    )
    assert_allclose(
        retention_rates["kept_share"], 1 - result.groupby(level=0)["outlier"].mean()
    )


def test_imputation_predictors_are_ranked_by_inlier_correlation(
    spark, ion_votes, odd_dir
):
    result = (
        outliers.imputation_partners(spark, odd_dir)
        .toPandas()
        .sort_values(["stationcode", "measure", "place"])
    )
    inliers = brute_force.hours(odd_dir, "FROM series")[ion_votes[0]["outlier"] == 0][
        list(ION_VIEW)
    ]
    assert len(result) == 90 * inliers.groupby(level=0).ngroups
    for (station, measure), predictors in result.groupby(["stationcode", "measure"]):
        correlations = (
            inliers.loc[station]
            .corr()[measure]
            .drop(measure)
            .sort_index()
            .sort_values(ascending=False, kind="stable")
        )
        assert list(predictors["partner"]) == list(correlations.index) and list(
            predictors["place"]
        ) == list(range(1, 10))
        assert_allclose(predictors["r"], correlations)


def test_carbon_ensemble_does_not_depend_on_row_order(spark, odd_dir, tmp_path):
    result = outliers.carbon_outlier_ensemble(spark, odd_dir)
    reordered_dir = made_up.write_tables(
        tmp_path, station_series=made_up.edge_case_series()[::-1]
    )
    assert_same_rows(
        outliers.carbon_outlier_ensemble(spark, reordered_dir), result, tolerance=0
    )
    result = to_hourly_pandas(result)
    assert (
        result[["oc", "ec"]].equals(carbon_points(odd_dir))
        and result["outlier"].isna().any()
    )
    assert_array_equal(result["ec_checked"], result["ec"].mask(result["outlier"] == 1))


def test_detector_subset_requires_majority_vote(spark, odd_dir):
    result = to_hourly_pandas(
        outliers.carbon_outlier_ensemble(spark, odd_dir, detectors=["hbos", "pca"])
    ).dropna(subset="votes")
    assert_array_equal(result["outlier"], result["hbos"] * result["pca"])
    with pytest.raises(ValueError, match="choose detectors"):
        outliers.carbon_outlier_ensemble(spark, odd_dir, detectors=["guesswork"])


def test_detector_rule_agreement(spark, odd_dir):
    result = outliers.detector_rule_agreement(spark, odd_dir).toPandas()
    result = result.set_index(["detector", "stationcode"]).sort_index()
    rule_labels = brute_force.hours(odd_dir, "FROM carbon_hours")["label"]
    labels_by_detector = {
        "lof": labels(
            score_per_station(carbon_points(odd_dir), brute_force.lof, 36), 0.1
        )
    }
    hbos = (
        run_sql(load_sql_definitions()["hbos_outliers"], odd_dir)
        .to_pandas()
        .set_index(brute_force.KEY)
    )
    labels_by_detector["hbos"] = hbos["label"][labels_by_detector["lof"].index]
    assert set(result.index.levels[0]) == set(outliers.UNSEEDED_DETECTORS)
    for name, predicted in labels_by_detector.items():
        confusion_masks = [
            (predicted == flag) & (rule_labels[predicted.index] == rule_flag)
            for flag in (1, 0)
            for rule_flag in (1, 0)
        ]
        assert_array_equal(
            result.loc[name], pd.concat(confusion_masks, axis=1).groupby(level=0).sum()
        )


def test_pca_scores_with_more_than_two_features(spark, odd_dir):
    points = Points.of(
        read_complete(spark, odd_dir, CARBON_VIEW).where("stationcode = 11"),
        CARBON_VIEW,
    )
    features = brute_force.hours(odd_dir, "FROM carbon_hours WHERE stationcode = 11")[
        list(CARBON_VIEW)
    ]
    variances, components = np.linalg.eigh(features.corr())
    projections = ((features - features.mean()) / features.std(ddof=0)) @ components
    assert_allclose(
        to_hourly_pandas(pca_scores(points))["score"],
        (projections**2 / variances).sum(axis=1),
    )
