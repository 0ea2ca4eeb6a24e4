"""Helpers for comparing a job's output with its SQL definition or another independent reference."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerosol_qc.plans.definitions import SHARED_TERMS
from aerosol_qc.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in `data_dir` registered as views."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.is_file():
            conn.sql(f"CREATE VIEW {name} AS FROM '{path}'")
    return pa.table(conn.sql(statement).arrow())


def query_shared_ctes(query: str, data_dir: str) -> pa.Table:
    """Run a query against the CTEs shared by the SQL definitions."""
    return run_sql(f"{SHARED_TERMS.read_text(encoding='utf-8')}{query}", data_dir)


def _sorted(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in table.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        _sorted(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_array_equal(
                actual[name].is_null(),
                expected[name].is_null(),
                err_msg=f"nulls of {name}",
            )
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
