"""Test column function edge cases against hand-computed values."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from aerosol_qc.functions import chemistry, hours, rules, values
from aerosol_qc.species import MEASURES, standard_catalog
from tests.made_up import INF, NAN, DST_GAP_HOUR, hour


@pytest.fixture
def evaluate(spark):
    def evaluate_on_single_row(columns, **measures):
        input_columns = [
            F.lit(measures.get(name)).cast("double").alias(name) for name in MEASURES
        ]
        return tuple(spark.range(1).select(*input_columns).select(*columns).first())

    return evaluate_on_single_row


def test_hours_ignore_daylight_saving(evaluate):
    timestamp = hours.parse_hour_text(F.lit("2019-03-10:02"))
    cases = [
        (timestamp, DST_GAP_HOUR),
        (hours.parse_hour_key(F.lit("2019031002")), DST_GAP_HOUR),
        (hours.format_hour_text(timestamp), "2019-03-10:02"),
        (hours.hour_key(timestamp), "2019031002"),
        (hours.day_key(timestamp), "20190310"),
        (hours.month_key(timestamp), "201903"),
        (hours.is_on_the_hour(timestamp), True),
        (hours.add_hours(hours.timestamp_ntz_literal(hour(-1)), 1), DST_GAP_HOUR),
        (
            hours.hours_between(
                hours.timestamp_ntz_literal(hour(-2)),
                hours.timestamp_ntz_literal(hour(22)),
            ),
            24,
        ),
        (hours.hours_in_month(timestamp), 744),
        (hours.hour_spine(hour(-1), hour(2)), [hour(-1), hour(0), hour(1)]),
    ]
    columns, expected = zip(*cases)
    assert evaluate(columns) == expected


def test_malformed_timestamps_parse_to_null(evaluate):
    invalid_timestamps = [
        "2019-02-29:00",
        "2019-01-01:24",
        "2019-01-01 05",
        " 2019-01-01:05",
        "2019-01-01:05\n",
        "0000-01-01:00",
        "",
    ]
    assert set(
        evaluate([hours.parse_hour_text(F.lit(text)) for text in invalid_timestamps])
    ) == {None}
    assert evaluate([hours.parse_hour_key(F.lit("20190101051"))]) == (None,)


def test_month_ranges_and_input_validation():
    assert hours.month_bounds("201912") == (datetime(2019, 12, 1), datetime(2020, 1, 1))
    assert hours.months_in_range(datetime(2019, 1, 31, 23), datetime(2019, 3, 1)) == [
        "201901",
        "201902",
    ]
    assert hours.months_in_range(hour(0), hour(0)) == []
    with pytest.raises(ValueError, match="yyyyMM"):
        hours.month_bounds("2019-1")
    with pytest.raises(ValueError, match="no zone"):
        hours.timestamp_ntz_literal(datetime(2019, 1, 1, tzinfo=timezone.utc))


def test_invalid_concentrations_become_null(evaluate):
    measures = {
        "pm10": 0.0,
        "pm25": -999.0,
        "so4": NAN,
        "no3": INF,
        "nh4": 1e-9,
        "oc": -1.0,
    }
    assert evaluate(map(values.positive_or_null, measures), **measures) == (
        None,
        None,
        None,
        None,
        1e-9,
        None,
    )
    assert evaluate(map(values.decode_sentinel, measures), **measures) == (
        0.0,
        None,
        None,
        None,
        1e-9,
        -1.0,
    )
    assert evaluate(map(values.encode_sentinel, ["oc", "ec"]), oc=1.5) == (
        "1.5",
        "-999.0",
    )


def test_nullify_where_keeps_value_when_condition_is_null(evaluate):
    masked_columns = [
        values.nullify_where(F.col(name) > 1, "pm25") for name in ("oc", "ec", "so4")
    ]
    assert evaluate(masked_columns, pm25=7, oc=2, ec=1) == (None, 7, 7)


def test_bounds_rounding_and_bins(evaluate):
    range_checks = [
        values.within("oc", 0, 1),
        values.within("oc", 0, 1, inclusive=False),
        values.within("ec", high=1),
    ]
    assert evaluate(range_checks, oc=1) == (True, False, None)
    assert evaluate(
        map(values.round_thousandths, ["oc", "ec"]), oc=0.0625, ec=0.1875
    ) == (0.062, 0.188)
    bins = [
        values.equal_width_bin(*map(F.lit, case), 10)
        for case in [(1.0, 1, 1), (2.0, 1, 2), (1.5, 1, 2)]
    ]
    assert evaluate(bins) == (0, 9, 5)


def test_totals_ignore_nulls_and_balances_propagate_them(evaluate):
    columns = [
        *chemistry.derived_quantities(*chemistry.ION_TOTALS).values(),
        chemistry.sna_balance(),
        chemistry.charge_ratio(),
    ]
    assert evaluate(columns, so4=48, no3=62, nh4=36) == (146, 146, 0, 1, None)
    assert evaluate(columns) == (0, 0, 0, None, None)
    equivalent_weights = {"so4": 48, "no3": 62, "cl_ion": 35.5}
    equivalent_weights |= {
        "na_ion": 23,
        "nh4": 18,
        "k_ion": 39,
        "mg_ion": 12,
        "ca_ion": 20,
    }
    assert evaluate(
        [chemistry.anion_equivalents(), chemistry.cation_equivalents()],
        **equivalent_weights,
    ) == (3, 5)


@pytest.mark.parametrize(
    ("oc", "ec", "label"),
    [(30, 20, 0), (31, 10, 1), (6, 10, 0), (22, 2, 1), (20, 2, 0)],
)
def test_carbon_limits_are_inclusive(evaluate, oc, ec, label):
    assert evaluate([rules.carbon_label()], pm25=100, oc=oc, ec=ec) == (label,)


@pytest.mark.parametrize(
    ("masses", "regime", "ordinary"),
    [
        ({"pm25": 15, "pm10": 100}, "both", False),
        ({"pm25": 15, "pm10": 20}, "clean", False),
        ({"pm25": 20, "pm10": 100}, "dust", False),
        ({"pm25": 30, "pm10": 100}, "ordinary", True),
        ({"pm25": 15}, "clean", None),
        ({"pm25": 16}, "unknown", None),
    ],
)
def test_air_regimes(evaluate, masses, regime, ordinary):
    assert evaluate([rules.air_regime(), rules.is_ordinary_air()], **masses) == (
        regime,
        ordinary,
    )


@pytest.mark.parametrize(("pm25", "exceeds"), [(10, True), (11, False)])
def test_metals_exceed_mass(evaluate, pm25, exceeds):
    assert evaluate([rules.metals_exceed_mass()], pm25=pm25, ca=6000, si=5000) == (
        exceeds,
    )


def test_standard_catalog_matches_catalog_table(spark, sample_dir):
    stored = spark.read.parquet(f"{sample_dir}/species_catalog.parquet").collect()
    assert list(standard_catalog().parameters) == sorted(map(tuple, stored))
    columns_by_priority = [method.column for method in standard_catalog().methods("ec")]
    assert columns_by_priority == ["ec_trans", "ec_refl", "ec_optics", "ec_raw"]
