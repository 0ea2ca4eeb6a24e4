"""Tests for the command-line interface."""

import re
from pathlib import Path

from aerosol_qc import cli


def test_cli_options_are_passed_to_job(spark, odd_dir, tmp_path):
    cli.main(
        [
            "measure_histograms",
            odd_dir,
            "--measures",
            "oc",
            "ec",
            "--bins",
            "2",
            "--save",
            str(tmp_path / "bins"),
        ]
    )
    bins = (
        spark.read.parquet(str(tmp_path / "bins")).select("measure", "bin").distinct()
    )
    assert sorted(bins.collect()) == [("ec", 0), ("ec", 1), ("oc", 0), ("oc", 1)]


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(cli.JOBS)
