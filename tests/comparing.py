"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tapledger.catalog import sql_definition
from tapledger.schemas import INPUT_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run the named reference query in DuckDB and return its rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql_definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive plan, without the initial plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value)
            for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference(result_df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the named reference query; return the row count."""
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(sql_definition(name))
        expected_dtypes = [
            (c, SPARK_TYPES[str(t)]) for c, t in zip(reference.columns, reference.types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        expected_rows = reference.fetchall()
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)
