"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from aerosol_qc.plans import classification, profiles, quality, relations


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        quality.sulfate_jump_mask,
        quality.sna_neighbour_spikes,
        quality.carbon_bounded_steps,
        profiles.peak_hours,
        profiles.measure_histograms,
        relations.ion_mass_closure,
        relations.nitrate_regression,
    ],
)
def test_plan_scans_once_and_avoids_expensive_operators(spark, sample_dir, job):
    plan = get_final_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python|InArrow", plan)


@pytest.mark.parametrize(
    "job", [classification.carbon_bayes_labels, relations.nitrate_regression]
)
def test_small_models_are_broadcast_without_shuffle_join(spark, sample_dir, job):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(job(session, sample_dir))
    assert "BroadcastExchange" in plan and not re.search(
        "_salt|SortMergeJoin|ShuffledHashJoin", plan
    )


def test_window_partitions_by_station_month_and_scan_prunes_columns(spark, sample_dir):
    plan = get_final_plan(quality.sna_neighbour_spikes(spark, sample_dir))
    assert (
        "ReadSchema: struct<time_text:string,stationcode:bigint,no3:double,so4:double,nh4:double>"
        in plan
    )
    assert re.search(r"\[stationcode#\d+L, month_key#\d+\], \[obs_time#\d+ ASC", plan)
    assert not re.search(r"\[stationcode#\d+L\], \[obs_time#\d+ ASC", plan)


def test_top_hours_are_limited_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*, 12, Partial",
        get_final_plan(profiles.top_carbon_hours(spark, sample_dir)),
    )
