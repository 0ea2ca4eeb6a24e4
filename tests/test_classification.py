"""Tests for the carbon classifiers against exact single-node reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aerosol_qc.models import svm
from aerosol_qc.models.metrics import classification_report
from aerosol_qc.plans import classification
from tests import brute_force, made_up
from tests.brute_force import FEATURES, to_hourly_pandas
from tests.comparing import assert_same_rows

PREDICTION_COLUMNS = ["pred_svm", "pred_bayes", "pred_knn"]
STATION_WITH_MOST_DATA = 11


@pytest.fixture(scope="module")
def hours(odd_dir):
    return brute_force.hours(odd_dir, "FROM carbon_hours")


@pytest.fixture(scope="module")
def transfer(hours):
    return hours.loc[[STATION_WITH_MOST_DATA]].query("oc_place > 6"), hours.drop(
        index=STATION_WITH_MOST_DATA, level=0
    )


def assert_predictions(result: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert result[PREDICTION_COLUMNS].drop(expected.index).isna().all(axis=None)
    agreement = (result.loc[expected.index, PREDICTION_COLUMNS] == expected).mean()
    assert (
        agreement["pred_bayes"] == agreement["pred_knn"] == 1
        and agreement["pred_svm"] >= 0.98
    )


def test_knn_labels(spark, odd_dir, transfer, group_layout):
    result = to_hourly_pandas(classification.carbon_knn_labels(spark, odd_dir))
    votes = brute_force.neighbour_votes(*transfer)
    assert result["label"].equals(transfer[1]["label"])
    assert_array_equal(result["votes"], votes)
    assert_array_equal(result["prediction"], votes > 2)


def test_svm_margins(spark, odd_dir, transfer, group_layout):
    result = to_hourly_pandas(classification.carbon_svm_labels(spark, odd_dir))
    margins = brute_force.svm_margins(*transfer)
    assert np.abs(result["margin"] - margins).mean() < 0.06
    assert_array_equal(result["prediction"], result["margin"] > 0)
    assert (result["prediction"] == (margins > 0)).mean() >= 0.98


def test_distributed_svm_matches_single_task_margins(
    spark, odd_dir, split_groups, monkeypatch
):
    single_task = to_hourly_pandas(classification.carbon_svm_labels(spark, odd_dir))
    split_groups()
    monkeypatch.setattr(svm, "SUM_FAN_IN", 4)
    distributed = to_hourly_pandas(
        classification.carbon_svm_labels(spark, odd_dir, sample_rows=300)
    )
    assert (distributed["margin"] - single_task["margin"]).abs().median() < 0.005
    assert_array_equal(distributed["prediction"], single_task["prediction"])


def test_single_class_training_set_always_predicts_that_class(spark, tmp_path):
    train_rows = [
        made_up.line(1, i, pm10=90.0, pm25=50.0, oc=30.0 + i, ec=2.0) for i in range(8)
    ]
    normal_test_row = made_up.line(2, 0, pm10=90.0, pm25=50.0, oc=5.0, ec=2.0)
    data_dir = made_up.write_tables(
        tmp_path, station_series=[*train_rows, normal_test_row]
    )
    assert classification.carbon_svm_labels(spark, data_dir).first()[2:] == (0, None, 1)
    assert classification.carbon_knn_labels(spark, data_dir).first()[2:] == (0, 2, 1)
    bayes = classification.carbon_bayes_labels(spark, data_dir).first()
    assert (bayes.score_0, bayes.prediction) == (None, 1)


def test_training_set_holds_out_20_percent_per_station(spark, odd_dir, hours, tmp_path):
    result = to_hourly_pandas(
        classification.carbon_training_set(spark, odd_dir, str(tmp_path))
    )
    expected = hours.query("oc_place > 6")
    assert result[[*FEATURES, "label"]].equals(expected[[*FEATURES, "label"]])
    assert_array_equal(
        result.groupby(level=0)["is_test"].sum(),
        -(-expected.groupby(level=0).size() // 5),
    )
    assert pd.read_parquet(tmp_path / "carbon_label_counts.parquet")[
        "n_rows"
    ].sum() == len(expected)


def test_per_station_models_predict_held_out_rows(spark, odd_dir, hours, tmp_path):
    result = to_hourly_pandas(
        classification.carbon_classifier_training(spark, odd_dir, str(tmp_path))
    )
    expected = []
    for _, rows in hours.query("oc_place > 6").join(result["is_test"]).groupby(level=0):
        if not rows["is_test"].all():
            expected.append(
                brute_force.predictions(rows[~rows["is_test"]], rows[rows["is_test"]])
            )
    assert_predictions(result, pd.concat(expected))
    report = pd.read_parquet(tmp_path / "held_out_accuracy.parquet").set_index(
        ["stationcode", "model"]
    )
    held_out = result.loc[STATION_WITH_MOST_DATA].query("is_test")
    assert report["accuracy"][STATION_WITH_MOST_DATA, "knn"] == pytest.approx(
        (held_out["pred_knn"] == held_out["label"]).mean()
    )
    saved_df = spark.read.parquet(str(tmp_path / "held_out_accuracy.parquet"))
    assert_same_rows(classification.carbon_held_out_accuracy(spark, odd_dir), saved_df)


def test_cross_station_validation(
    spark, odd_dir, hours, transfer, tmp_path, group_layout
):
    result = to_hourly_pandas(
        classification.carbon_cross_station_validation(spark, odd_dir, str(tmp_path))
    )
    test_size = -(-len(transfer[0]) // 5)
    assert dict(result["role"].value_counts()) == {
        "test": test_size,
        "train": len(transfer[0]) - test_size,
        "other": len(transfer[1]),
    }
    rows = hours.loc[result.index]
    is_training = result["role"] == "train"
    assert_predictions(
        result, brute_force.predictions(rows[is_training], rows[~is_training])
    )
    assert set(pd.read_parquet(tmp_path / "validation_report.parquet")["model"]) == {
        "svm",
        "bayes",
        "knn",
    }


def test_classification_report_matches_hand_computed_metrics(spark):
    rows = [
        ("a", 0, 0),
        ("a", 0, 1),
        ("a", 1, 1),
        ("a", 1, 1),
        ("b", 0, 1),
        ("c", 1, 1),
    ]
    report = classification_report(
        spark.createDataFrame(rows, "model string, label int, prediction int"),
        ["model"],
    )
    assert {row[:2]: pytest.approx(row[2:]) for row in report.collect()} == {
        ("a", "0"): (1, 1 / 2, 2 / 3, 2, 0.75),
        ("a", "1"): (2 / 3, 1, 0.8, 2, 0.75),
        ("a", "macro"): (5 / 6, 0.75, 11 / 15, 4, 0.75),
        ("a", "weighted"): (5 / 6, 0.75, 11 / 15, 4, 0.75),
        **{
            ("b", name): (0, 0, 0, int(name != "1"), 0)
            for name in ("0", "1", "macro", "weighted")
        },
        **{("c", name): (1, 1, 1, 1, 1) for name in ("1", "macro", "weighted")},
    }


def test_cross_station_classification_report(spark, odd_dir, transfer):
    report = (
        classification.carbon_classification_report(spark, odd_dir)
        .where("class_name = 'macro'")
        .toPandas()
    )
    expected_accuracy = (
        brute_force.predictions(*transfer)
        .eq(transfer[1]["label"], axis=0)
        .groupby(level=0)
        .mean()
    )
    reported_accuracy = report.pivot(
        index="stationcode", columns="model", values="accuracy"
    )
    assert_allclose(reported_accuracy, expected_accuracy[["pred_bayes", "pred_knn"]])


def test_approx_knn_uses_neighbours_from_other_stations(
    spark, odd_dir, hours, group_layout
):
    result = to_hourly_pandas(classification.approx_network_knn_labels(spark, odd_dir))
    points = hours[FEATURES].to_numpy()
    stations = hours.index.get_level_values(0).to_numpy()
    sq_distances = np.where(
        stations[:, None] == stations,
        np.inf,
        brute_force.squared_distances(points, points),
    )
    index_by_key = {
        f"{station} {time:%Y-%m-%d:%H}": i
        for i, (station, time) in enumerate(hours.index)
    }
    neighbours = np.array(
        [[index_by_key[key] for key in set(keys)] for keys in result["neighbours"]]
    )
    assert neighbours.shape == (len(hours), 5)
    assert_allclose(
        result["kth_distance"],
        np.sqrt(np.take_along_axis(sq_distances, neighbours, axis=1).max(axis=1)),
    )
    assert (
        result["kth_distance"] <= 1.1 * brute_force.nearest(sq_distances, 5)[0][:, -1]
    ).all()
    assert_array_equal(
        result["votes"], hours["label"].to_numpy()[neighbours].sum(axis=1)
    )
    assert_array_equal(result["prediction"], result["votes"] > 2)
