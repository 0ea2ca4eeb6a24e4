"""Test each reason code of the contextual validity review with a synthetic day that triggers it."""

import pytest

from aerosol_qc.plans.quality import contextual_validity_review
from tests import made_up

BASELINE_VALUES = {
    "pm10": 80.0,
    "pm25": 50.0,
    "so4": 4.8,
    "no3": 6.2,
    "nh4": 3.6,
    "oc": 8.0,
    "ec": 2.0,
    "fe": 500.0,
    "ca": 400.0,
}

# Each scenario is (baseline overrides for all hours, overrides for the middle hour, expected verdicts for that hour).
DAY_SCENARIOS = {
    "nothing is wrong": ({}, {}, {}),
    "sulfate spikes": (
        {},
        {"so4": 40.0},
        {
            ("ion_balance", "so4"): ("invalid", "isolated_spike"),
            ("ion_balance", "no3"): ("valid", "other_value_spiked"),
            ("ion_balance", "nh4"): ("valid", "other_value_spiked"),
        },
    ),
    "the mass monitor dips": (
        {},
        {"pm25": 22.0},
        {("oc_share", "oc"): ("valid", "pm25_spike")},
    ),
    "dust blows": (
        {"pm10": 400.0, "fe": 3000.0},
        {},
        {("metal_above_limit", "fe"): ("valid", "dust_day")},
    ),
    "iron spikes in dust": (
        {"pm10": 400.0},
        {"fe": 3000.0},
        {
            ("metal_above_limit", "fe"): ("invalid", "isolated_spike"),
        },
    ),
    "smog": (
        {"pm10": 300.0, "pm25": 200.0, "fe": 3000.0},
        {},
        {("metal_above_limit", "fe"): ("valid", "heavy_day")},
    ),
    "clean air": (
        {"pm10": 20.0, "pm25": 12.0, "oc": 3.0, "ca": 50.0},
        {},
        {
            ("metal_below_limit", "ca"): ("valid", "clean_day"),
        },
    ),
    "a plume passes": (
        {},
        {"pm25": 140.0, "fe": 3000.0},
        {("metal_above_limit", "fe"): ("valid", "follows_pm25")},
    ),
    "elemental carbon stays low": (
        {"ec": 0.5},
        {},
        {
            ("oc_ec", "oc"): ("uncertain", "continuous"),
            ("oc_ec", "ec"): ("uncertain", "continuous"),
        },
    ),
    "iron is measured once": (
        {"fe": -999.0},
        {"fe": 3000.0},
        {
            ("metal_above_limit", "fe"): ("uncertain", "no_context"),
        },
    ),
    "metals outweigh the mass": (
        {"fe": 60_000.0},
        {},
        {
            ("metal_total", "fe"): ("invalid", "exceeds_mass"),
            ("metal_total", "ca"): ("invalid", "exceeds_mass"),
            ("metal_above_limit", "fe"): ("uncertain", "continuous"),
        },
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    rows = [
        made_up.line(
            station,
            offset,
            **BASELINE_VALUES | day_overrides | (hour_overrides if offset == 2 else {}),
        )
        for station, (day_overrides, hour_overrides, _) in enumerate(
            DAY_SCENARIOS.values()
        )
        for offset in range(5)
    ]
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("days"), station_series=rows
    )
    return [
        row
        for row in contextual_validity_review(spark, data_dir).collect()
        if row.obs_time == made_up.hour(2)
    ]


@pytest.mark.parametrize(("station", "day"), list(enumerate(DAY_SCENARIOS)))
def test_scenario_produces_expected_verdicts(verdicts, station, day):
    actual = {
        (row.rule_name, row.measure): (row.verdict, row.reason)
        for row in verdicts
        if row.stationcode == station
    }
    assert actual == DAY_SCENARIOS[day][2]
