"""Test pollution episode detection on synthetic stations against hand-computed values."""

from datetime import date

import pytest

from aerosol_qc.plans.profiles import pollution_episode_drilldown
from tests import made_up


def make_series_row(
    station: int, march_day: int, hour_of_day: int = 0, **measures
) -> dict:
    """Build a series row for a day and hour in March 2019. Days past 31 roll over into later months."""
    return made_up.line(station, 24 * (march_day - 10) - 2 + hour_of_day, **measures)


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    rows = [
        make_series_row(1, 28, pm25=20.0, so4=2.0),
        make_series_row(1, 30, pm25=50.0),
        make_series_row(1, 30, 23, pm25=110.0, so4=70.0),
        *[make_series_row(1, 31, pm25=100.0, fe=7.0)] * 3,
        make_series_row(1, 32, pm25=140.0),
        make_series_row(1, 32, 5, so4=10.0),
        make_series_row(1, 33, so4=6.0),
        make_series_row(1, 34, pm25=80.0),
        make_series_row(2, 1, pm25=75.0),
        make_series_row(2, 2, pm25=75.0000004),
        make_series_row(2, 3, pm25=75.000001),
        make_series_row(2, 5, pm25=76.0),
        *[make_series_row(3, day, pm25=90.0) for day in (*range(31, 63), 92, 94)],
    ]
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("episodes"), station_series=rows
    )
    return sorted(pollution_episode_drilldown(spark, data_dir).collect())


def spans(episodes, station: int) -> list[tuple]:
    return [
        (row.first_day, row.last_day)
        for row in episodes
        if (row.stationcode, row.measure) == (station, "pm25")
    ]


def test_episodes_end_on_missing_pm25_but_span_month_boundaries(found):
    assert spans(found, 1) == [
        (date(2019, 3, 30), date(2019, 4, 1)),
        (date(2019, 4, 3), date(2019, 4, 3)),
    ]
    assert spans(found, 3) == [
        (date(2019, 3, 31), date(2019, 5, 1)),
        (date(2019, 5, 31),) * 2,
        (date(2019, 6, 2),) * 2,
    ]


def test_rounded_daily_mean_must_exceed_threshold(found):
    assert spans(found, 2) == [(date(2019, 3, 3),) * 2, (date(2019, 3, 5),) * 2]


def test_episode_means_are_compared_to_non_episode_baseline(found):
    assert [row[3:] for row in found if row.stationcode == 1] == [
        ("fe", 1, 7, None, None, None),
        ("pm25", 4, 100, 20, 5, 1),
        ("so4", 2, 40, 4, 10, 2),
        ("pm25", 1, 80, 20, 4, 1),
    ]


def test_ratios_are_null_for_station_without_baseline(found):
    assert {row[-3:] for row in found if row.stationcode == 3} == {(None, None, None)}
