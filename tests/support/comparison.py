"""Helpers for running reference SQL in DuckDB and comparing query results."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.sources.schemas import TABLE_NAMES


def run_sql(statement: str, export_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``export_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_NAMES:
            connection.read_parquet(f"{export_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is None, row[index]) for index in non_float_indices
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual_columns, expected_columns = (
        [(c.name, c.type) for c in table.schema] for table in (actual, expected)
    )
    assert actual_columns == expected_columns, set(actual_columns) ^ set(
        expected_columns
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
