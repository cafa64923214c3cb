"""Order-insensitive table comparisons, with a float tolerance to allow for summation order."""

import math
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from joulecast.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, converting timestamps to naive UTC datetimes."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting only the given columns."""
    selected = table.select(list(columns)) if columns else table
    return sorted((tuple(row.values()) for row in records(selected)), key=_row_sort_key)


def _order(value):
    if isinstance(value, list | tuple):
        return (1, [_order(element) for element in value])
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _row_sort_key(row: tuple) -> list:
    inexact_values = [value for value in row if isinstance(value, float | list)]
    exact_values = [None if isinstance(value, float | list) else value for value in row]
    return [
        _order(exact_values),
        [value is None for value in row],
        _order(inexact_values),
    ]


def is_close(actual, expected) -> bool:
    """Compare two values recursively, with a tolerance for floats."""
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    actual, expected = sorted(actual, key=_row_sort_key), sorted(
        expected, key=_row_sort_key
    )
    mismatches = [pair for pair in zip(actual, expected) if not is_close(*pair)]
    assert not mismatches[:1]
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ignored_columns=()
) -> None:
    """Assert that the result has the query's columns and rows, excluding ``ignored_columns``."""
    expected = run_sql(sql, data_dir)
    actual = result.drop(*ignored_columns)
    assert expected.num_rows
    assert actual.columns == expected.column_names
    assert_rows_equal(to_sorted_tuples(actual), to_sorted_tuples(expected))


def assert_approx_quantile(
    value: float, quantile: float, sorted_values: list[float]
) -> None:
    """Assert that the value occurs in the data within a 0.1% rank error of ``quantile``."""
    target_rank = math.ceil(quantile * len(sorted_values))
    tolerance = math.ceil(len(sorted_values) / 1000)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance
