"""Test job output files, including rerun and restart behaviour."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerosol_qc.plans import ingestion, profiles, quality
from aerosol_qc.sources import hour_files
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import hour, make_reading

HEADER = ",".join(hour_files.expected_header(made_up.CATALOG))
FEBRUARY_HOUR_OFFSET = -300


def read_exported_rows(export_dir) -> list[dict]:
    rows = []
    for part in export_dir.glob("part-*"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture
def two_months(tmp_path):
    rows = [
        make_reading(FEBRUARY_HOUR_OFFSET, 11, "pm25", 7.5),
        make_reading(0, 11, "tl", 0.0005),
        make_reading(0, 110, "ti", 2.0),
    ]
    return made_up.write_tables(
        tmp_path / "data",
        readings=rows,
        station_list=[(11, 1.0, 2.0), (110, None, None)],
    )


def test_readings_round_trip_through_hour_and_station_files_after_interrupt(
    spark, two_months, tmp_path, monkeypatch
):
    attempted_months = []
    original_write = hour_files.write_hour_files
    output_dir = tmp_path / "out é"

    def interrupt_first_march_write(hourly, catalog, folder, month):
        attempted_months.append(month)
        if month == "201903" and attempted_months.count(month) == 1:
            raise KeyboardInterrupt
        original_write(hourly, catalog, folder, month)

    monkeypatch.setattr(hour_files, "write_hour_files", interrupt_first_march_write)
    with pytest.raises(KeyboardInterrupt):
        ingestion.assemble_hour_files(spark, two_months, str(output_dir))
    assembled = ingestion.assemble_hour_files(
        spark, two_months, str(output_dir)
    ).toArrow()
    assert sorted(attempted_months) == ["201902", "201903", "201903"]
    ingestion.assemble_hour_files(spark, two_months, str(output_dir), months=["201902"])
    assert (
        attempted_months[-1] == "201902"
        and len(list(output_dir.glob("hour_files/*/[!_.]*"))) == (28 + 31) * 24
    )

    header, first, second = (
        (output_dir / "hour_files/201903/obs_com_2019031002.txt")
        .read_text()
        .splitlines()
    )
    assert (
        header == HEADER
        and first.startswith("11,1.0,2.0,-999.0,")
        and second.count("-999.0") == 42
    )
    assert_same_rows(
        ingestion.regroup_station_files(
            spark, str(output_dir / "hour_files"), str(output_dir)
        ),
        assembled,
    )
    loaded_df = ingestion.load_station_series(
        spark, str(output_dir / "station_files"), str(output_dir)
    )
    assert_same_rows(loaded_df.drop("month_key"), assembled)


def test_balance_report_skips_completed_stages_on_restart(
    spark, two_months, tmp_path, monkeypatch
):
    attempted_tables = []
    original_write = ingestion.write_table

    def interrupt_first_report_write(df, folder, name, **options):
        attempted_tables.append(name)
        if len(attempted_tables) == 3:
            raise KeyboardInterrupt
        return original_write(df, folder, name, **options)

    monkeypatch.setattr(ingestion, "write_table", interrupt_first_report_write)
    with pytest.raises(KeyboardInterrupt):
        ingestion.readings_to_balance_report(spark, two_months, str(tmp_path))
    report_df = ingestion.readings_to_balance_report(spark, two_months, str(tmp_path))
    assert attempted_tables == [
        "assembled_hours",
        "assembled_series",
        "balance_report",
        "balance_report",
    ]
    assert sorted(row.n_unknown for row in report_df.collect()) == [672, 672, 744, 744]


def test_station_list_can_be_a_csv_file(spark, two_months, tmp_path):
    csv_path = tmp_path / "stations.csv"
    csv_path.write_text(
        'name,latitude,stationcode,longitude\n"公园, north",2.00049,11,\nnone,1,n/a,1\n',
        "utf-8",
    )
    result = ingestion.assemble_hour_files(
        spark, two_months, months=["201902"], station_list=str(csv_path)
    )
    assert result.groupBy("stationcode", "longitude", "latitude").max(
        "pm25"
    ).collect() == [(11, None, 2.0, 7.5)]


def test_station_files_are_sorted_and_overwritten(spark, odd_dir, tmp_path):
    def read_station_lines(station):
        (part,) = (tmp_path / f"station_files/station={station}").glob("part-*")
        return [line.split(",") for line in part.read_text().splitlines()]

    ingestion.regroup_station_files(spark, odd_dir, str(tmp_path))
    assert [line[0] for line in read_station_lines(11)] == [
        "2019-03-10:02",
        "2019-03-10:03",
        "2019-03-10:04",
        "2019-04-01:00",
    ]
    assert {len(line) for line in read_station_lines(11)} == {45}
    assert read_station_lines(11)[-1][1:6] == [
        "11",
        "-999.0",
        "-999.0",
        "-999.0",
        "6.0",
    ]

    result = ingestion.regroup_station_files(
        spark, odd_dir, str(tmp_path), start=hour(1), end=hour(2), header=True
    )
    assert [line[0] for line in read_station_lines(11)] == [
        "time",
        "2019-03-10:03",
        "2019-03-10:04",
    ]
    assert (
        ",".join(read_station_lines(110)[0]) == f"time,{HEADER}"
        and result.filter("stationcode = 110").count() == 1
    )


def test_station_files_can_be_partitioned_by_year(spark, tmp_path):
    files = [
        (f"obs_com_{key}.txt", "stationcode,PM25\n11,1")
        for key in ("2018123123", "2019010100")
    ]
    result = ingestion.regroup_station_files(
        spark,
        made_up.write_tables(tmp_path, hour_files=files),
        str(tmp_path),
        yearly=True,
    )
    partition_dirs = sorted(
        path.name for path in tmp_path.glob("station_files/station=*")
    )
    assert (
        partition_dirs == ["station=11_2018", "station=11_2019"] and result.count() == 2
    )


def test_regrouping_rejects_invalid_arguments(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="reversed"):
        ingestion.regroup_station_files(spark, odd_dir, start=hour(1), end=hour(0))
    with pytest.raises(FileNotFoundError):
        ingestion.regroup_station_files(spark, str(tmp_path / "absent"))


def test_malformed_station_lines_are_loaded_or_quarantined(spark, tmp_path):
    # Synthetic lines: one truncated, one duplicate, one with a non-numeric value, and two with invalid keys.
    (tmp_path / "files").mkdir()
    (tmp_path / "files/11.txt").write_text(
        "2019-03-10:02,11,1.5,-999,30,20\n2019-03-10:02,11,1.5,-999,30,20\n2019-03-10:03,11,1.5,2,--,-999.00,4\n"
        "2019-03-10:24,11,1.5,2,30\n2019-03-10:04,eleven,1.5,2,30\n"
    )
    for _ in range(2):
        loaded_df = ingestion.load_station_series(
            spark, str(tmp_path / "files"), str(tmp_path)
        )
    assert [row[:8] for row in loaded_df.sort("obs_time").collect()] == [
        (11, hour(0), "201903", 1.5, None, 30, 20, None),
        (11, hour(1), "201903", 1.5, 2, None, None, 4),
    ]
    rejected = pq.read_table(tmp_path / "rejected_lines.parquet")
    assert rejected["time_text"].to_pylist() == ["2019-03-10:24", "2019-03-10:04"]


def test_analyses_read_loaded_table_and_overwrite_output(spark, odd_dir, tmp_path):
    ingestion.load_station_series(spark, odd_dir, str(tmp_path))
    for job in (quality.pm_quality_control, quality.publish_cleaned_series):
        expected = job(spark, odd_dir, str(tmp_path)).toArrow()
        assert_same_rows(job(spark, str(tmp_path), str(tmp_path)), expected)


def test_incremental_loads_upsert_into_stored_series(spark, tmp_path):
    rows = [
        made_up.line(station, FEBRUARY_HOUR_OFFSET + offset, pm25=5.0)
        for station in (11, 110)
        for offset in range(3)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        station_series=rows,
        hour_files=[
            (
                f"obs_com_{hour(FEBRUARY_HOUR_OFFSET + 2):%Y%m%d%H}.txt",
                "stationcode,PM25\n11,6\n12,7",
            )
        ],
        readings=[
            make_reading(FEBRUARY_HOUR_OFFSET, 110, "pm25", 8.0),
            make_reading(0, 110, "pm25", 9.0),
        ],
        station_list=[(110, None, None)],
    )
    output_dir = str(tmp_path / "out")
    ingestion.load_station_series(spark, data_dir, output_dir)
    ingestion.hour_files_to_series(spark, data_dir, output_dir)
    merged_df = ingestion.readings_to_series(spark, data_dir, output_dir).sort(
        "stationcode", "obs_time"
    )
    assert merged_df.select("stationcode", "pm25").collect() == [
        (11, 5),
        (11, 5),
        (11, 6),
        (12, 7),
        (110, 8),
        (110, 5),
        (110, 5),
        (110, 9),
    ]


def test_merge_keeps_hours_present_in_only_one_feed(spark, two_months, tmp_path):
    ion_dir = made_up.write_tables(
        tmp_path / "ions",
        readings=[make_reading(0, 11, "so4", 3.0), make_reading(5, 11, "no3", 4.0)],
    )
    merged_df = ingestion.merge_family_feeds(
        spark, two_months, feed_dirs=[f"ion={ion_dir}"]
    ).filter("stationcode = 11")
    assert merged_df.sort("obs_time").select(
        "obs_time", "pm25", "so4", "no3", "tl"
    ).collect() == [
        (hour(FEBRUARY_HOUR_OFFSET), 7.5, None, None, None),
        (hour(0), None, 3, None, 0.0005),
        (hour(5), None, None, 4, None),
    ]


def test_merge_sets_feed_presence_flags_and_is_idempotent(spark, tmp_path):
    rows = [
        make_reading(0, 11, "pm25", 0.0),
        make_reading(0, 11, "oc_trans", 4.0),
        make_reading(0, 110, "oc_refl", 6.0),
    ]
    data_dir = made_up.write_tables(
        tmp_path, readings=rows * 2, station_list=[(11, None, None), (110, None, None)]
    )
    for _ in range(2):
        merged_df = ingestion.merge_family_feeds(spark, data_dir, data_dir).sort(
            "stationcode"
        )
    assert merged_df.select(
        "has_pm", "has_ion", "has_carbon", "has_metal", "pm25", "so4", "oc"
    ).collect() == [
        (True, False, True, False, None, None, 4),
        (False, False, True, False, None, None, None),
    ]
    assert pq.read_table(tmp_path / "merged_feeds.parquet").num_rows == 2


def test_ion_export_uses_file_labels_and_overwrites_output(spark, odd_dir, tmp_path):
    counts = [
        profiles.export_complete_ion_rows(spark, odd_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    rows = read_exported_rows(tmp_path / "complete_ion_rows.csv")
    assert (
        ",".join(rows[0])
        == "stationcode,obs_time,PM25,Cl-,NO3-,SO42-,Ca2+,Na+,K+,NH4+,Mg2+"
    )
    assert counts == [len(rows)] * 2
