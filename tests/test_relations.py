"""Test regression imputation and iterative sigma clipping against NumPy least squares."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aerosol_qc.plans import relations
from tests import brute_force
from tests.brute_force import to_hourly_pandas


def predict(training: pd.DataFrame, target: str, features: pd.DataFrame) -> pd.Series:
    design_matrix = training[features.columns].assign(one=1.0)
    if (
        len(design_matrix) == 0
        or np.linalg.matrix_rank(design_matrix) < design_matrix.shape[1]
    ):
        return pd.Series(np.nan, features.index)
    return (
        features.assign(one=1.0) @ np.linalg.lstsq(design_matrix, training[target])[0]
    )


@pytest.mark.parametrize("overwrite", [False, True])
def test_imputes_sulfate_then_nitrate(spark, odd_dir, tmp_path, overwrite):
    result = to_hourly_pandas(
        relations.ion_gap_filling(
            spark, odd_dir, str(tmp_path), overwrite_nitrate=overwrite
        )
    )
    hourly = brute_force.hours(
        odd_dir, "FROM hours WHERE ions_complete OR so4 IS NULL AND nh4 IS NOT NULL"
    )
    assert result.index.equals(hourly.index)
    assert_array_equal(result["role"] != "gap", hourly["ions_complete"])
    for _, rows in hourly.join(result.drop(columns="nh4")).groupby(level=0):
        assert (rows["role"] == "test").sum() == -(-rows["ions_complete"].sum() // 5)
        training = rows.query("role == 'train'")
        expected_so4 = rows["so4"].fillna(
            predict(training, "so4", rows[["nh4"]]).round(3)
        )
        measured_no3 = rows["no3"].mask(overwrite & (rows["role"] == "gap"))
        assert_allclose(rows["so4_filled"], expected_so4)
        expected_no3 = measured_no3.fillna(
            predict(training, "no3", rows[["nh4"]].assign(so4=expected_so4)).round(3)
        )
        assert_allclose(rows["no3_filled"], expected_no3)
    stored = (
        pd.read_parquet(tmp_path / "filled_ions.parquet")
        .set_index(brute_force.KEY)
        .sort_index()
    )
    assert_array_equal(
        stored["so4_imputed"], hourly["so4"].isna() & stored["so4_filled"].notna()
    )
    assert stored["so4_imputed"].any() and stored["so4_filled"].isna().any()


def test_iterative_sigma_clipping(spark, odd_dir, group_layout):
    result = to_hourly_pandas(relations.iterative_mass_closure(spark, odd_dir))
    hourly = brute_force.hours(
        odd_dir, "FROM hours WHERE n_ions = 8 AND pm25 IS NOT NULL"
    )
    hourly = hourly.assign(expected=np.nan, removed_in=np.nan)
    for _, rows in hourly.groupby(level=0):
        inliers = rows
        for iteration in range(1, 11):
            if len(inliers) < 3 or inliers["pm25"].nunique() == 1:
                break
            hourly.loc[rows.index, "expected"] = predict(
                inliers, "ionic", rows[["pm25"]]
            )
            residuals = inliers["ionic"] - hourly["expected"][inliers.index]
            is_outlier = residuals.abs() > 3 * residuals.std() + 1e-9
            hourly.loc[inliers.index[is_outlier], "removed_in"], inliers = (
                iteration,
                inliers[~is_outlier],
            )
    assert hourly["removed_in"].max() > 2
    assert_allclose(result, hourly[["ionic", "expected", "removed_in"]])


def test_imputation_error_is_measured_on_holdout_set(spark, odd_dir):
    rows = to_hourly_pandas(relations.ion_gap_filling(spark, odd_dir)).loc[11]
    training = rows.query("role == 'train'")
    holdout = rows.query("role == 'test'")
    predicted_so4 = predict(training, "so4_filled", holdout[["nh4"]]).round(3)
    error = (
        predict(
            training, "no3_filled", holdout[["nh4"]].assign(so4_filled=predicted_so4)
        ).round(3)
        - holdout["no3_filled"]
    )
    metrics = (
        relations.ion_gap_filling_error(spark, odd_dir)
        .where("stationcode = 11 AND measure = 'no3'")
        .first()
    )
    assert_allclose(metrics[2:], [len(error), error.mean(), np.sqrt((error**2).mean())])
