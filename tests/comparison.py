"""Helpers for comparing a job's output with the result of its SQL definition."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from pleamar.definitions import get_sql_definition
from tests.made_up import SCHEMAS


def assert_matches_definition(job, spark, data_dir: str, **parameters) -> None:
    """Assert that a job returns the same rows as its SQL definition on the same input."""
    actual = job(spark, data_dir, **parameters).toArrow()
    assert_same_rows(actual, run_sql(get_sql_definition(job), data_dir))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.schema.names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in double_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )
