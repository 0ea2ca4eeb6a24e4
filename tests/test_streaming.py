"""Tests that streaming results match a full batch run despite out-of-order data and restarts."""

import os
import random
import time

import pandas as pd
import pytest

from aerosol_qc.plans.definitions import load_sql_definitions
from aerosol_qc.streaming import readings, series
from aerosol_qc.streaming.view import FileStreamSource
from tests import made_up
from tests.comparing import assert_same_rows, run_sql, query_shared_ctes
from tests.made_up import hour, make_reading

MIDNIGHT = 22


class Inbox:
    def __init__(self, base_dir, table):
        self.folder = base_dir / "inbox"
        self.table = table
        self.output = str(base_dir / "out")

    def deliver(self, *batches, period="day") -> FileStreamSource:
        for rows in batches:
            made_up.write_rows(
                self.folder / f"{len(list(self.folder.glob('*')))}.parquet",
                self.table,
                rows,
            )
        return FileStreamSource(str(self.folder), files_per_batch=1, period=period)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path, "readings")


def split_alternating_rows(rows):
    rows = random.Random(0).sample(rows, len(rows))
    return rows[::2], rows[1::2]


def test_station_activity_accumulates_across_runs_regardless_of_file_mtime(
    spark, inbox
):
    first_batch = [
        make_reading(0, None, "so4", None, delay_days=1),
        make_reading(0, 11, "so4", made_up.NAN, qccode=1),
    ]
    readings.follow_station_activity(spark, inbox.deliver(first_batch), inbox.output)
    second_batch = [make_reading(0.5, None, "so4", 1.0, delay_days=1.01)]
    source = inbox.deliver(second_batch)
    one_year_ago = time.time() - 365 * 86400
    os.utime(inbox.folder / "1.parquet", (one_year_ago, one_year_ago))
    result_df = readings.follow_station_activity(spark, source, inbox.output)
    assert result_df.sort("stationcode").collect() == [
        (None, hour(0).date(), 2, 1, 2, 1, hour(0.5)),
        ("11", hour(0).date(), 1, 1, 0, 0, hour(0)),
    ]


def test_late_readings_trigger_and_retract_alerts(spark, odd_dir, inbox):
    def ingest_and_get_alerts(*rows):
        return readings.follow_pm_jump_alerts(
            spark, odd_dir, inbox.deliver(rows), inbox.output
        ).collect()

    assert (
        ingest_and_get_alerts(
            make_reading(MIDNIGHT, 11, "pm25", 50.0),
            make_reading(MIDNIGHT + 2, 11, "pm25", 5.0),
        )
        == []
    )
    assert ingest_and_get_alerts(make_reading(MIDNIGHT - 1, 11, "pm25", 10.0)) == [
        (11, hour(MIDNIGHT), 50, 10, True, True)
    ]
    assert ingest_and_get_alerts(make_reading(MIDNIGHT - 1, 11, "pm25", 45.0)) == []


def test_ion_balance_requires_all_three_ions(spark, odd_dir, inbox):
    source = inbox.deliver(
        [make_reading(0, 99, "so4", 1.0)],
        *split_alternating_rows(made_up.edge_case_readings()),
    )
    expected = query_shared_ctes(
        "FROM accepted_balances WHERE balance IS NOT NULL", odd_dir
    )
    assert_same_rows(
        readings.follow_ion_balance(spark, odd_dir, source, inbox.output), expected
    )


def test_late_reading_merges_adjacent_service_spells(spark, odd_dir, inbox):
    def ingest_and_get_spells(*hour_offsets):
        source = inbox.deliver(
            [make_reading(offset, 11, "so4", 1.0) for offset in hour_offsets]
        )
        spells_df = readings.follow_service_spells(spark, odd_dir, source, inbox.output)
        assert_same_rows(
            spark.read.parquet(f"{inbox.output}/service_spells.parquet").drop(
                "station_bucket"
            ),
            spells_df,
        )
        return [row[2:] for row in spells_df.sort("first_hour").collect()]

    assert ingest_and_get_spells(0, 3, 4, 6, *range(20, 50), 51, 200) == [
        (hour(0), hour(0), 1, None),
        (hour(3), hour(4), 2, 2),
        (hour(6), hour(6), 1, 1),
        (hour(20), hour(49), 30, 13),
        (hour(51), hour(51), 1, 1),
        (hour(200), hour(200), 1, 148),
    ]
    assert ingest_and_get_spells(3, 5, 30, 50) == [
        (hour(0), hour(0), 1, None),
        (hour(3), hour(6), 4, 2),
        (hour(20), hour(51), 32, 13),
        (hour(200), hour(200), 1, 148),
    ]


def test_file_with_smaller_path_overwrites_existing_hour(spark, odd_dir, tmp_path):
    files = made_up.edge_case_hour_files()
    inbox = Inbox(tmp_path, "hour_files")
    series.follow_hour_files(spark, odd_dir, inbox.deliver(files[1:]), inbox.output)
    result_df = series.follow_hour_files(
        spark, odd_dir, inbox.deliver(files[:3]), inbox.output
    )
    assert_same_rows(
        result_df.drop("file_path"),
        run_sql(load_sql_definitions()["regroup_station_files"], odd_dir),
    )
    assert [
        row.stationcode for row in result_df.where("file_path LIKE '%stale%'").collect()
    ] == [12]


def test_duplicate_rows_are_scored_once(spark, odd_dir, tmp_path):
    inbox = Inbox(tmp_path, "station_series")
    source = inbox.deliver(
        *split_alternating_rows(made_up.edge_case_series()), period="month"
    )
    result_pdf = series.follow_carbon_scores(
        spark, odd_dir, source, inbox.output
    ).toPandas()
    hourly_pdf = query_shared_ctes("FROM bayes_predictions", odd_dir).to_pandas()
    counts_pdf = hourly_pdf.assign(
        n=1, differs=hourly_pdf["label"] != hourly_pdf["prediction"]
    )[["n", "prediction", "label", "differs"]]
    expected_pdf = (
        counts_pdf.groupby([hourly_pdf["stationcode"], hourly_pdf["obs_time"].dt.date])
        .sum()
        .reset_index()
    )
    assert sorted(result_pdf.to_numpy().tolist()) == expected_pdf.to_numpy().tolist()


def test_hour_file_stream_ingests_raw_text_files(spark, odd_dir, tmp_path):
    for name, content in made_up.edge_case_hour_files():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes((content or "").encode())
    result_df = series.follow_hour_files(
        spark,
        odd_dir,
        FileStreamSource(str(tmp_path / "inbox"), text_files=True),
        str(tmp_path),
    )
    assert_same_rows(
        result_df.drop("file_path"),
        run_sql(load_sql_definitions()["regroup_station_files"], odd_dir),
    )
    with pytest.raises(ValueError, match="partitioned by day"):
        series.follow_hour_files(
            spark,
            odd_dir,
            FileStreamSource(str(tmp_path / "inbox"), period="month"),
            str(tmp_path),
        )
