"""Helpers for comparing a DataFrame with expected rows or with the result of a DuckDB query."""

import io
import json
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from newsflow.plans.sql import expand_subqueries
from tests.samples import TABLE_SCHEMAS, make_df


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts of Python values, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_rows(df, *order_by)]


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Evaluate a column expression on each text and return the results keyed by text."""
    input_df = make_df(spark, [{"text": text} for text in texts], "text string")
    return {
        row["text"]: row["value"]
        for row in collect_rows(input_df.withColumn("value", expression(input_df.text)))
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(query: str, data_dir: str) -> list[dict]:
    """Run a query in DuckDB and return its rows, expanding each ``${name}`` to the library query of that name."""
    return run_sql(expand_subqueries(query), data_dir).to_pylist()


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert _get_type_names(actual) == _get_type_names(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats to nine digits and messages as parsed JSON."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _get_type_names(table: pa.Table) -> list[str]:
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _sort_rows(rows: list[dict]) -> list[dict]:
    def non_float_sort_key(row: dict) -> list[tuple]:
        return [
            (value is None, str(value))
            for _, value in sorted(row.items())
            if not isinstance(value, float)
        ]

    parsed_rows = (
        row | {"message": json.loads(row["message"])} if row.get("message") else row
        for row in rows
    )
    return sorted(parsed_rows, key=non_float_sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
