"""Helpers for comparing Spark results with expected rows and DuckDB reference results."""

from __future__ import annotations

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger import catalog
from skyledger.schemas import TABLE_FIELDS


def get_sql_statements(*packages: str) -> dict[str, str]:
    """Return the available reference SQL statements, keyed by query name."""
    statements = {}
    for package in packages or catalog.PACKAGES:
        if find_spec(f"skyledger.{package}.sql"):
            module = vars(import_module(f"skyledger.{package}.sql"))
            names = [
                name for name in catalog.queries(package) if name.upper() in module
            ]
            statements |= {name: module[name.upper()] for name in names}
    return statements


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLE_FIELDS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, preserving row order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_equal(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
        assert (
            rows_match
        ), f"{left} != {right} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    table = actual.toArrow()
    assert _schema_fields(table) == _schema_fields(expected)
    # DuckDB's timestamps are already in UTC; the cast only attaches the time zone.
    tz_aware_schema = pa.schema([(field.name, field.type) for field in table.schema])
    assert_rows(table, to_tuples(expected.cast(tz_aware_schema)))


def _schema_fields(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding error cannot misalign rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float | None)]
    rounded_values = [
        f"{value + 1 / 7:.7g}" if isinstance(value, float) else str(value)
        for value in row
    ]
    float_values = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return exact_values, rounded_values, float_values


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
