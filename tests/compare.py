"""Helpers for order-insensitive comparison of query results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.sql import load_statements

TOLERANCE = 1e-9


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL against a recording."""
    return run_sql(load_statements()[name], data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with all timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns, strict=True), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} should be {expected_row}"
    assert actual.num_rows == expected.num_rows


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list | dict):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(
            found, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return found == wanted
