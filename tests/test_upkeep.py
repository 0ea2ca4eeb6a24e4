"""Tests for month-end close and station file repair, using synthetic readings and deliberately malformed rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerosol_qc.plans import upkeep
from tests import made_up
from tests.made_up import INF, NAN, hour, line, make_reading

APRIL_HOUR_OFFSET = 526


def read_file_contents(base_dir: Path, pattern: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(base_dir)): path.read_bytes()
        for path in base_dir.glob(pattern)
    }


def read_quarantined_rows(output_dir: Path) -> list[tuple]:
    rows = pq.read_table(output_dir / "quarantined_lines.parquet").to_pylist()
    return sorted(((row["stationcode"], row["outcome"]) for row in rows), key=str)


def test_repair_accounts_for_all_rows_and_preserves_precision(spark, tmp_path):
    edge_case_row = line(
        11,
        1,
        pm10=0.1 + 0.2,
        pm25=NAN,
        cl_ion=None,
        no3=-3.0,
        so4=INF,
        ca_ion=1e-300,
        ga=NAN,
    )
    invalid_time_row = line(11, 0, ga=None) | {"time_text": "2019-03-10:24"}
    rows = [
        *[edge_case_row] * 3,
        line(11, 0, pm25=0.0),
        *[line(11, 2, ga=None)] * 2,
        invalid_time_row,
        line(2**40, 0, ga=None),
    ]
    data_dir = made_up.write_tables(tmp_path, station_series=rows)
    assert sorted(upkeep.repair_station_files(spark, data_dir, data_dir).collect()) == [
        (11, "11.txt", 1, 2, 2, 2, hour(0), hour(1), 2),
        (2**40, None, 0, 1, 0, 0, None, None, 0),
    ]
    assert [path.name for path in (tmp_path / "repaired_files").iterdir()] == ["11.txt"]
    first_row, second_row = (
        text.split(",")
        for text in (tmp_path / "repaired_files/11.txt").read_text().splitlines()
    )
    assert (first_row[:2], len(first_row), second_row[-1]) == (
        ["2019-03-10:02", "11"],
        45,
        "-999.0",
    )
    assert list(map(float, second_row[2:10])) == [
        100.5,
        -999,
        0.1 + 0.2,
        -999,
        -999,
        -3,
        INF,
        1e-300,
    ]
    assert read_quarantined_rows(tmp_path) == [
        (2**40, "short"),
        (11, "bad_time"),
        (11, "short"),
        (11, "short"),
    ]


def test_repair_rerun_overwrites_only_input_stations(spark, tmp_path):
    def run_repair(run_name: str, rows: list) -> list:
        data_dir = made_up.write_tables(tmp_path / run_name, station_series=rows)
        return sorted(
            upkeep.repair_station_files(spark, data_dir, str(tmp_path)).collect()
        )

    run_repair(
        "first",
        [
            line(station, offset, ga=ga)
            for station in (11, 12, 13)
            for offset, ga in enumerate([1.0, None])
        ],
    )
    repaired_dir = tmp_path / "repaired_files"
    before = read_file_contents(repaired_dir, "*.txt")
    assert run_repair("second", [line(11, 5), line(12, 5, ga=None)]) == [
        (11, "11.txt", 0, 0, 0, 1, hour(5), hour(5), 0),
        (12, None, 0, 1, 0, 0, None, None, 0),
    ]
    after = read_file_contents(repaired_dir, "*.txt")
    assert sorted(after) == ["11.txt", "13.txt"] and after["13.txt"] == before["13.txt"]
    assert list(read_file_contents(repaired_dir, "_replaced/*/12.txt").values()) == [
        before["12.txt"]
    ]
    assert read_quarantined_rows(tmp_path) == [(12, "short"), (13, "short")]


def test_repair_does_not_modify_source_files(spark, tmp_path):
    source_dir = tmp_path / "damaged"
    trailing_fields = ",2.0" * 42
    source_dir.mkdir()
    (source_dir / "a.txt").write_text(
        "".join(
            f"2019-03-10:02,{prefix}{trailing_fields}\n"
            for prefix in ("11,3", "11,1", "11", "x,1")
        )
    )
    before = read_file_contents(source_dir, "*")
    report_df = upkeep.repair_station_files(spark, str(source_dir), str(tmp_path)).sort(
        "stationcode"
    )
    assert [row[:6] for row in report_df.collect()] == [
        (None, None, 1, 0, 0, 0),
        (11, "11.txt", 0, 1, 1, 1),
    ]
    assert (
        tmp_path / "repaired_files/11.txt"
    ).read_text() == f"2019-03-10:02,11,1.0{trailing_fields}\n"
    with pytest.raises(ValueError, match="among the damaged"):
        upkeep.repair_station_files(spark, str(source_dir), str(source_dir))
    assert read_file_contents(source_dir, "*") == before
