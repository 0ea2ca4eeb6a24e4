"""Tests that jobs return empty results instead of failing on empty input tables."""

import inspect

import pytest

from aerosol_qc.cli import JOBS
from aerosol_qc.streaming.view import FileStreamSource
from tests import made_up


@pytest.fixture(scope="module")
def compute(spark, tmp_path_factory):
    tables = {
        name: [] for name in made_up.edge_case_tables() if name != "species_catalog"
    }
    empty_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)
    empty_source = FileStreamSource(str(tmp_path_factory.mktemp("inbox")))

    def run_job(name):
        required_params = [
            p.name
            for p in inspect.signature(JOBS[name]).parameters.values()
            if p.default is p.empty
        ]
        args = [
            empty_source if param == "feed" else empty_dir
            for param in required_params[1:]
        ]
        return JOBS[name](spark, *args).collect()

    return run_job


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "copy_database_readings"]
)
def test_empty_input_returns_empty_result(computed, name):
    assert computed == []
