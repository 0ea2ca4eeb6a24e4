"""Test profiles without exact expected output: estimates meet their error bounds and samples are unbiased."""

import numpy as np

from aerosol_qc.plans import profiles
from aerosol_qc.species import CARBON_VIEW
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, query_shared_ctes


def test_approx_percentiles_are_within_rank_error(spark, tmp_path):
    samples = np.random.default_rng(0).lognormal(3, 1, 40_000)
    series_rows = [
        made_up.line(20 + i // 1000, i % 1000, pm25=value)
        for i, value in enumerate(samples)
    ]
    tables = made_up.edge_case_tables()
    data_dir = made_up.write_tables(
        tmp_path, **tables | {"station_series": series_rows + tables["station_series"]}
    )
    query = "SELECT measure, unnest([strftime(obs_time, '%Y%m'), 'all']) AS period, value FROM cells WHERE value > 0"
    groups = dict(
        iter(
            query_shared_ctes(query, data_dir)
            .to_pandas()
            .groupby(["measure", "period"])["value"]
        )
    )
    rows = profiles.approx_monthly_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values, estimates = groups[row[:2]], list(row[3:])
        assert (
            estimates == sorted(estimates)
            and values.min() <= estimates[0]
            and estimates[-1] <= values.max()
        )
        for probability, estimate in zip(
            [0.05, 0.5, 0.9, 0.95, 0.99], estimates, strict=True
        ):
            assert (values < estimate).mean() <= probability + 0.002 and (
                values <= estimate
            ).mean() >= probability - 0.002


def test_review_sample(spark, odd_dir, tmp_path):
    sample = profiles.review_sample(spark, odd_dir).toArrow()
    reordered_dir = made_up.write_tables(
        tmp_path, station_series=made_up.edge_case_series()[::-1]
    )
    assert_same_rows(profiles.review_sample(spark, reordered_dir), sample)
    hourly = brute_force.hours(odd_dir, "FROM series")[list(CARBON_VIEW)]
    by_kind = (
        sample.to_pandas()
        .set_index(["kind", *brute_force.KEY], verify_integrity=True)
        .sort_index()
    )
    head_sample = by_kind.loc["head"]
    random_sample = by_kind.loc["random"]
    by_station = hourly.groupby(level=0)
    assert head_sample.equals(by_station.head(5)) and random_sample.equals(
        hourly.loc[random_sample.index]
    )
    assert (
        random_sample.groupby(level=0)
        .size()
        .equals(head_sample.groupby(level=0).size())
    )
    relative_positions = (
        (by_station.cumcount() + 0.5) / by_station["oc"].transform("size")
    )[random_sample.index]
    assert abs(relative_positions.mean() - 0.5) < 1 / np.sqrt(len(random_sample))
