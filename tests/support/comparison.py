"""Helpers for comparing job results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from macadam.plans.statements import get_statement
from macadam.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the expected result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(get_statement(job_name)).to_arrow_table()


def table_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of row tuples."""
    return table_to_rows(df.toArrow())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal as multisets, comparing floats to 12 significant digits and timestamps in UTC."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(job_name: str, result: pa.Table, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL output."""
    expected = run_reference_sql(job_name, data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(table_to_rows(result), table_to_rows(expected))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
