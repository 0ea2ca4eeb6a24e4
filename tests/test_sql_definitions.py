"""Tests that every job with a SQL definition returns the same rows as that query."""

import pytest

from aerosol_qc.cli import JOBS
from aerosol_qc.plans.definitions import load_sql_definitions
from tests.comparing import assert_same_rows, run_sql

DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def compute(spark, odd_dir, sample_dir):
    def run_job_and_sql(name, tables):
        data_dir = {"odd": odd_dir, "sample": sample_dir}[tables]
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            DEFINITIONS[name], data_dir
        )

    return run_job_and_sql


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(computed, name, tables):
    assert_same_rows(*computed)
