"""Helpers for comparing query results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_snapshot(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the snapshot."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_sql(folder: str, sql: str) -> pa.Table:
    with open_snapshot(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame, *column_names: str) -> list[dict]:
    return (df.select(*column_names) if column_names else df).toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *column_names: str) -> list:
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df, *column_names)), key=_sort_key
    )
    return [row[0] for row in rows] if len(column_names) == 1 else rows


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        pairs = {
            name: (value, expected_row[name]) for name, value in actual_row.items()
        }
        differences = {
            name: pair for name, pair in pairs.items() if not _values_match(*pair)
        }
        assert not differences, f"found and wanted {differences} in {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same schema (column names, order and types) and the same rows."""
    assert _layout(actual) == _layout(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_rows(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: _sort_key([row[name] for name in sorted(row)]))


def _sort_key(values) -> list:
    rounded = (
        round(value, 6) if isinstance(value, float) else value for value in values
    )
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in rounded
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
