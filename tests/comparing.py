"""Helpers for comparing Spark results with DuckDB results and literal rows."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result, ignoring row order."""
    assert_same_table(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, comparing floats to about nine digits and distinguishing null from NaN."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by `order_by`."""
    return [row[name] for row in df.orderBy(*order_by).collect()]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` contains exactly the expected rows in any order, comparing floats approximately."""

    def nulls_first_key(row: tuple) -> list:
        return [(value is not None, value if value is not None else 0) for value in row]

    actual = sorted(map(tuple, df.collect()), key=nulls_first_key)
    assert len(actual) == len(expected), actual
    for actual_row, expected_row in zip(actual, sorted(expected, key=nulls_first_key)):
        assert actual_row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def snapshot_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under `folder` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
