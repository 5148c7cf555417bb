"""Helpers for comparing a plan's result with its reference SQL or with expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quotelake.plans.sql import statement
from quotelake.schema import TABLES
from quotelake.sources.tables import table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_statement(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    return run_sql(statement(name), data_dir)


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection.sql(query)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of the named SQL statement."""
    assert_matches(df, run_statement(name, data_dir))


def assert_matches(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that ``df`` matches the schema and rows of a DuckDB relation."""
    expected_dtypes = [
        (column, SPARK_TYPES[str(dtype)]) for column, dtype, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected.fetchall())
