"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quaywatch.plans import definitions
from tests.rows import INPUT_SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder: str, query_name: str) -> pa.Table:
    """Run the reference SQL for the named query."""
    return run_sql(folder, definitions.statement(query_name))


def _strip_timezones(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    fields = [
        (field.name, naive_type if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point rounding error."""
    actual, expected = (
        _sort_rows(
            _strip_timezones(table.toArrow() if isinstance(table, DataFrame) else table)
        )
        for table in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(
                left, right
            ), f"{name} differs:\n{actual.slice(index, 1).to_pylist()}\n{expected.slice(index, 1).to_pylist()}"
