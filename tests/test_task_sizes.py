"""Tests that task count, not task size, scales with input and that jobs avoid unnecessary shuffles.

All stations and values are synthetic.
"""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerosol_qc import session
from aerosol_qc.plans import ingestion, quality, upkeep
from aerosol_qc.sources import sheets
from aerosol_qc.streaming.readings import follow_hourly_values
from tests import made_up
from tests.made_up import hour, make_reading

STATIONS = range(1, 25)
MARCH_HOURS = 744


@pytest.fixture
def small_tasks(monkeypatch):
    """Reduce the target task size to about half a month of measurements for one station."""
    monkeypatch.setattr(session, "TASK_VALUES", 18_000)


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("network"),
        readings=[
            make_reading(0, station, "so4", value)
            for station in STATIONS
            for value in (1.0, 3.0, 3.0)
        ],
        station_list=[(station, 100.0, 30.0) for station in STATIONS],
    )


def count_rows_per_file(table_path) -> list[int]:
    return [
        pq.read_metadata(file).num_rows for file in table_path.glob("*=*/*.parquet")
    ]


def test_assemble_hour_files_bounds_partition_size(
    spark, network_dir, small_tasks, tmp_path, monkeypatch
):
    original_in_tasks = sheets._in_tasks
    max_partition_sizes = []

    def spy_in_tasks(lines_df, action):
        max_partition_sizes.append(
            lines_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        original_in_tasks(lines_df, action)

    monkeypatch.setattr(sheets, "_in_tasks", spy_in_tasks)
    written_df = ingestion.assemble_hour_files(spark, network_dir, str(tmp_path))
    assert written_df.agg(F.count("*"), F.sum("so4")).first() == (
        len(STATIONS) * MARCH_HOURS,
        len(STATIONS) * 3,
    )
    assert max(count_rows_per_file(tmp_path / "hours_to_file.parquet")) < 1000
    assert max(max_partition_sizes) < 1000


def test_close_months_scales_task_count_with_input(
    spark, network_dir, small_tasks, tmp_path
):
    report_df = upkeep.close_months(spark, network_dir, output_dir=str(tmp_path))
    assert sorted(report_df.select("stationcode", "max_kept").collect()) == [
        (station, 3) for station in STATIONS
    ]
    row_counts = count_rows_per_file(tmp_path / "closed_series.parquet")
    assert sum(row_counts) == len(STATIONS) * MARCH_HOURS and len(
        row_counts
    ) > session.shuffle_partitions(spark)


def test_series_regrouping_scales_task_count_with_input(
    spark, network_dir, small_tasks, tmp_path
):
    report_df = ingestion.readings_to_balance_report(spark, network_dir, str(tmp_path))
    assert sorted(report_df.collect()) == [
        (station, "201903", MARCH_HOURS, 0, 0, MARCH_HOURS) for station in STATIONS
    ]
    assert len(
        count_rows_per_file(tmp_path / "assembled_series.parquet")
    ) > session.shuffle_partitions(spark)


@pytest.mark.parametrize("loaded", [False, True])
def test_validity_review_limits_station_months_per_task(
    spark, tmp_path, request, loaded
):
    rows = [
        row
        for station in STATIONS
        for row in made_up.generate_series_rows(station, range(-280, -160), station)
    ]
    data_dir = made_up.write_tables(tmp_path, station_series=rows + rows[:50])
    if loaded:
        ingestion.load_station_series(spark, data_dir, data_dir)
    expected = quality.contextual_validity_review(spark, data_dir).collect()
    request.getfixturevalue("small_tasks")
    actual = (
        quality.contextual_validity_review(spark, data_dir)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert len({row.task for row in actual}) > session.shuffle_partitions(spark)
