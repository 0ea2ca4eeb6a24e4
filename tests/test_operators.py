"""Test that operators that distribute a group across tasks match single-task results."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from aerosol_qc.operators import (
    checks,
    joins,
    quantiles,
    ranking,
    sampling,
    series,
    stations,
)
from aerosol_qc.sources.tables import read_series, read_table
from aerosol_qc.species import HOUR_KEY, ION_VIEW
from tests.comparing import assert_same_rows
from tests.made_up import CATALOG, hour

HOURS_SCHEMA = "stationcode bigint, obs_time timestamp_ntz, pm25 double"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("range_limit", [quantiles.MAX_RANGE_VALUES, 5])
def test_exact_percentiles(spark, monkeypatch, range_limit, group_layout):
    monkeypatch.setattr(quantiles, "MAX_RANGE_VALUES", range_limit)
    rng = np.random.default_rng(0)
    groups = {
        "signed": np.append(rng.normal(0, 50, 500), [0.0, -0.0, 1e300, -1e-320]),
        "narrow": np.append(1 + rng.random(500) * 1e-9, [1.001, 1.000001]),
        "tied": rng.integers(0, 3, 500).astype(float),
        "single": np.array([7.0]),
    }
    rows = [(name, float(value)) for name, group in groups.items() for value in group]
    rows += [("single", None), ("empty", None)]
    probabilities = quantiles.percentile_names([0, 5, 50, 70, 99, 100])
    result = quantiles.exact_percentiles(
        spark.createDataFrame(rows, "g string, v double"), ["g"], "v", probabilities
    ).collect()
    assert {row.g: row.n for row in result} == {
        name: len(group) for name, group in groups.items()
    }
    for row in result:
        assert_allclose(
            row[2:],
            np.quantile(groups[row.g], list(probabilities.values())),
            rtol=1e-13,
        )


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 100])
def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HOT_KEYS", 1)
    lookup = joins.Lookup(
        spark.createDataFrame([(1, "x" * 200), (2, "y")], "key bigint, name string"),
        ["key"],
    )
    joined_df = lookup.join(
        spark.createDataFrame([(1,)] * 50 + [(2,), (3,), (None,)], "key int")
    )
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (lookup.size > limit)
    assert sorted(joined_df.collect(), key=repr) == [(1, "x" * 200)] * 50 + [
        (2, "y"),
        (3, None),
        (None, None),
    ]


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 8).select(F.lit(1).alias("key"))
    lookup_df = spark.range(3).toDF("key").hint("merge")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_counts = (
            joins.salted_join(skewed_df, lookup_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        sum(row[1] for row in partition_counts) == 8000
        and max(row[1] for row in partition_counts) <= 3000
    )


def test_changes_are_computed_across_empty_months(spark):
    rows = [
        (1, hour(0), 10.0),
        (1, hour(1), 50.0),
        (1, hour(3000), 10.0),
        (1, hour(3001), None),
        (1, hour(9000), 20.0),
    ]
    hourly_df = spark.createDataFrame([*rows, (2, hour(2), 99.0)], HOURS_SCHEMA)

    def collect_changes(**options):
        changes_df = series.with_changes(hourly_df, ["pm25"], **options)
        return changes_df.sort(*HOUR_KEY).select("pm25_diff", "pm25_change").collect()

    nulls = (None, None)
    assert collect_changes() == [nulls, (40, 0.8), (-40, 4), nulls, nulls, nulls]
    assert collect_changes(max_gap_hours=1) == [
        nulls,
        (40, 0.8),
        nulls,
        nulls,
        nulls,
        nulls,
    ]


def test_row_numbering_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("id % 2 AS parity", "id % 7 AS size", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = ranking.number_rows(
            df, ["parity"], [F.col("size").desc(), "id"]
        ).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = numbered.sort_values(
        ["parity", "size", "id"], ascending=[True, False, True]
    )
    assert list(ordered["place"]) == 2 * list(range(1, 1501))


def test_train_test_split_is_exact_and_deterministic(spark, monkeypatch):
    sizes = {1: 1, 2: 5, 3: 35, 4: 36, 5: 1000}
    df = spark.createDataFrame(
        [(code, hour(i), 1.0) for code, size in sizes.items() for i in range(size)],
        HOURS_SCHEMA,
    )
    split = sampling.with_test_flag(df, 0.2, seed=3).toArrow()
    holdout = split.to_pandas().query("is_test")
    assert dict(holdout["stationcode"].value_counts()) == {
        1: 1,
        2: 1,
        3: 7,
        4: 8,
        5: 200,
    }
    assert abs(
        holdout.query("stationcode == 5")["obs_time"].mean() - hour(500)
    ) < pd.Timedelta(hours=70)
    monkeypatch.setattr("aerosol_qc.operators.groups.SMALL_GROUP_ROWS", 4)
    assert_same_rows(sampling.with_test_flag(df.repartition(3), 0.2, seed=3), split)
    other_seed_holdout = (
        sampling.with_test_flag(df, 0.2, seed=4).toPandas().query("is_test")
    )
    assert set(other_seed_holdout["obs_time"]) != set(holdout["obs_time"])


def test_stations_can_be_derived_from_readings(spark, odd_dir):
    stations_df = stations.stations_from_readings(
        read_table(spark, odd_dir, "readings")
    )
    assert stations_df.sort("stationcode").collect() == [
        (code, None, None) for code in (11, 98, 99, 110)
    ]


def test_clean_or_dusty_hours_can_be_exempt_from_ion_balance_check(spark, odd_dir):
    hourly_df = series.select_family(read_series(spark, odd_dir, ION_VIEW), "ion")
    unbalanced = checks.check_ions(hourly_df, exempt_clean_or_dusty=True).where(
        "NOT balance_ok"
    )
    unbalanced = unbalanced.join(hourly_df, list(HOUR_KEY)).toPandas()
    is_exempt = (unbalanced["pm25"] <= 15) | (
        unbalanced["pm25"] / unbalanced["pm10"] < 0.3
    )
    assert (
        is_exempt.any()
        and not is_exempt.all()
        and unbalanced["sna_checked"].notna().equals(is_exempt)
    )
