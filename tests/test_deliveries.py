"""Tests for table upserts that are stopped, resumed and replayed."""

import os

import pytest

from aerosol_qc.plans import deliveries
from tests import made_up


def test_upsert_reads_only_new_files_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    data_dir = made_up.write_tables(
        tmp_path / "the data", station_list=[(code, None, None) for code in range(20)]
    )
    first_file, second_file = (
        tmp_path / f"the data/readings.parquet/{name}.parquet"
        for name in ("first", "second")
    )
    made_up.write_rows(
        first_file,
        "readings",
        [made_up.make_reading(0, code, "so4", 1.0) for code in range(20)],
    )
    deliveries.upsert_late_readings(spark, data_dir, str(tmp_path))
    original_parts = set(tmp_path.glob("station_hours.parquet/month_key=*/*/part-*"))
    original_stat = first_file.stat()

    # Corrupt the first file, preserving its size and mtime, so that any attempt to reread it fails.
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    made_up.write_rows(
        second_file, "readings", [made_up.make_reading(0, 7, "so4", 2.0)]
    )
    for _ in range(2):
        result = deliveries.upsert_late_readings(spark, data_dir, str(tmp_path))
        assert dict(result.select("stationcode", "so4").collect()) == dict.fromkeys(
            range(20), 1
        ) | {7: 2}
    assert (
        len(original_parts) > 4
        and sum(not part.exists() for part in original_parts) == 1
    )
