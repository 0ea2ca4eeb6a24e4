"""Tests comparing job output with hand-computed or pandas results on synthetic edge-case stations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from aerosol_qc.plans import classification, outliers, profiles, quality, relations
from aerosol_qc.species import CARBON_VIEW, ION_VIEW, MEASURES, METALS
from tests import brute_force, made_up
from tests.made_up import hour, line, make_reading

END_OF_MARCH = 526


@pytest.fixture
def station(tmp_path):
    """Return a function that writes one station's measures, given as lists or as dicts keyed by hour offset."""

    def write_station(**measures) -> str:
        hours = pd.DataFrame(
            {name: pd.Series(values, dtype=float) for name, values in measures.items()}
        )
        return made_up.write_tables(
            tmp_path,
            station_series=[line(1, offset, **row) for offset, row in hours.iterrows()],
        )

    return write_station


@pytest.fixture(scope="module")
def long_series(spark, tmp_path_factory):
    """Build a three-month series with gaps, constant columns and a large offset, read in many small Arrow batches."""
    rows = [
        row | {"na_ion": 0.1, "hg": 0.3, "pb": 1e6 + abs(row["pb"])}
        for row in made_up.generate_series_rows(1, range(0, 2000, 4), seed=9, gaps=0.04)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    values = pd.DataFrame(rows)[list(MEASURES)]
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("long"), station_series=rows
    )
    return session, data_dir, values.where(values > 0)


def filter_strict_carbon(values: pd.DataFrame) -> pd.DataFrame:
    rule = "oc / pm25 <= 0.3 and ec / pm25 <= 0.2 and (oc + ec) / pm25 <= 0.5 and 0.6 <= oc / ec <= 10"
    return values[list(CARBON_VIEW)].dropna().query(rule)


@pytest.mark.parametrize(
    "job", [relations.ion_correlations, relations.metal_correlations]
)
def test_correlations_aggregate_across_batches(long_series, job):
    session, data_dir, values = long_series
    pairs = [
        row
        for row in job(session, data_dir).collect()
        if {row.x, row.y} <= set(MEASURES)
    ]
    expected = values.loc[:, values.nunique() > 1].corr().stack()
    not_null = values.notna()
    assert [row.n for row in pairs] == [
        (not_null[row.x] & not_null[row.y]).sum() for row in pairs
    ]
    assert [row.r for row in pairs] == pytest.approx(
        [expected.get((row.x, row.y)) for row in pairs], abs=1e-9
    )
    assert None in [row.r for row in pairs] and len(pairs) >= 45


def test_strict_carbon_correlations(long_series):
    session, data_dir, values = long_series
    result = (
        relations.strict_carbon_correlations(session, data_dir)
        .where("x = 'ec' AND y = 'oc'")
        .first()
    )
    assert (result.n, result.r) == pytest.approx(
        (
            len(filter_strict_carbon(values)),
            filter_strict_carbon(values).corr()["oc"]["ec"],
        )
    )


def test_summary_matches_pandas_describe(long_series):
    session, data_dir, values = long_series
    result = (
        profiles.measure_summary(session, data_dir, (5, 50, 99))
        .toPandas()
        .set_index("measure")
        .iloc[:, 1:]
    )
    expected = (
        values.assign(**values[list(METALS)] / 1000).describe([0.05, 0.5, 0.99]).T
    )
    assert_allclose(result.loc[expected.index], expected, rtol=1e-7, atol=1e-12)
    assert result["std"]["na_ion"] == 0


def test_regressions_match_numpy_least_squares(long_series):
    session, data_dir, values = long_series
    fits = {
        row.model: row
        for row in relations.station_regressions(session, data_dir).collect()
    }
    fits["charge"] = (
        relations.pairwise_fit_lines(session, data_dir, ["ae", "ce"])
        .where("x = 'ce'")
        .first()
    )
    model_inputs = {
        "ion": (values, "so4 / 48 + no3 / 62", "nh4 / 18"),
        "crust": (values, "ca / 1000", "si / 1000"),
        "carbon": (filter_strict_carbon(values), "ec", "oc"),
        "charge": (
            values,
            "na_ion / 23 + nh4 / 18 + k_ion / 39 + mg_ion / 12 + ca_ion / 20",
            "so4/48 + no3/62 + cl_ion/35.5",
        ),
    }
    for name, (df, *exprs) in model_inputs.items():
        x, y = pd.concat(map(df.eval, exprs), axis=1).dropna().to_numpy().T
        assert (fits[name].n, fits[name].slope, fits[name].intercept) == pytest.approx(
            (len(x), *np.polyfit(x, y, 1))
        )

    ions = values[list(ION_VIEW)].dropna()
    coefficients, (rss,), *_ = np.linalg.lstsq(
        ions.assign(one=1)[["one", "nh4", "so4"]], ions["no3"]
    )
    expected = pytest.approx((len(ions), *coefficients, np.sqrt(rss / len(ions))))
    result = relations.nitrate_regression(session, data_dir).collect()
    assert {row[0]: row[1:] for row in result} == {1: expected, None: expected}


def test_detects_frozen_instrument_runs(spark, station):
    data_dir = station(
        ga=dict.fromkeys(range(END_OF_MARCH - 3, END_OF_MARCH + 4), 2),
        mg_ion=[1] * 6,
        so4=[3] * 5 + [4],
        pm25=dict.fromkeys([10, 11, 12, 13, 15, 16, 17, 18], 9),
    )
    assert sorted(
        row[1:] for row in quality.frozen_instrument_runs(spark, data_dir).collect()
    ) == [
        ("ga", 2, hour(END_OF_MARCH - 3), hour(END_OF_MARCH + 3), 7),
        ("mg_ion", 1, hour(0), hour(5), 6),
    ]
    assert hour(END_OF_MARCH - 1).month < hour(END_OF_MARCH).month


def test_value_on_iqr_fence_is_not_an_outlier(spark, station):
    stats = profiles.carbon_box_stats(
        spark, station(oc=[6.9, 10, 11, 12, 15], ec=[2] * 5)
    ).collect()
    assert sorted(row[1:] for row in stats) == [
        ("ec", 5, 2, 2, 2, 2, 2, 0, 0),
        ("oc", 5, 10, 11, 12, 10, 15, 1, 0),
    ]


def test_spikes_exceed_threshold_for_both_neighbours_and_metals_ignore_ramps(
    spark, station
):
    series = [6, 10, 6, 6, 5.9, 10, 5.9, 6, 20, 60, 60, 10, 60]
    data_dir = station(so4=series, fe=series)
    spikes = quality.sna_neighbour_spikes(spark, data_dir).collect()
    assert sorted(row.obs_time for row in spikes) == [hour(5), hour(8), hour(11)]
    isolated = quality.metal_isolated_spikes(spark, data_dir).collect()
    assert {row.obs_time: row.direction for row in isolated} == {
        hour(5): "high",
        hour(11): "low",
    }


def test_hbos_scores_with_constant_feature(spark, station):
    data_dir = station(
        oc=[1, 1, 1.5, 2, 11, *[99] * 6], ec=[1] * 11, pm10=[9] * 11, pm25=[8] * 11
    )
    scores = brute_force.to_hourly_pandas(outliers.hbos_outliers(spark, data_dir))[
        "score"
    ]
    assert_allclose(scores, -np.log2([0.7, 0.7, 0.7, 0.3, 0.3]))


def test_imputes_elemental_carbon_from_ratio_regression(spark, station):
    data_dir = station(
        oc=[10, 20, 30, 50, 16, 1], ec=[2, 7, 12, 1], pm25=[100] * 6, pm10=[150] * 6
    )
    imputed = relations.ec_gap_filling(spark, data_dir).sort("obs_time").collect()
    assert [row[2:] for row in imputed] == [(3, pytest.approx(5)), (3, None)]


def test_imputes_from_best_available_predictor(spark, station):
    increasing = list(range(1, 11))
    measures = {name: [1] * 12 for name in ION_VIEW} | {
        "nh4": [*increasing, 20],
        "so4": [2 * value + 1 for value in increasing],
        "no3": [2, 1, *increasing[2:], 5.5, 5.5],
    }
    imputed = (
        relations.partner_gap_filling(spark, station(**measures))
        .where("measure = 'so4'")
        .sort("obs_time")
    )
    assert imputed.select("partner", "estimate").collect() == [("nh4", 41), ("no3", 12)]


def test_leave_one_station_out_validation(spark, tmp_path):
    rows = [
        row
        for code in (1, 2, 3)
        for row in made_up.generate_series_rows(code, range(60), seed=code)
    ]
    data_dir = made_up.write_tables(tmp_path, station_series=rows)
    hours = pd.DataFrame(rows).eval(
        "oc_pm25=oc/pm25\nec_pm25=ec/pm25\nocec_pm25=(oc+ec)/pm25\noc_ec=oc/ec"
    )
    hours["label"] = (~hours.index.isin(filter_strict_carbon(hours).index)).astype(int)
    trimmed = hours[
        hours.groupby("stationcode")["oc"].rank(method="first", ascending=False) > 6
    ]
    for row in classification.leave_one_station_out_validation(
        spark, data_dir
    ).collect():
        held_out = hours[hours["stationcode"] == row.stationcode]
        predicted = brute_force.predictions(
            trimmed[trimmed["stationcode"] != row.stationcode], held_out
        )["pred_bayes"]
        assert (row.n_train, row.accuracy) == (
            108,
            pytest.approx((predicted == held_out["label"]).mean()),
        )
