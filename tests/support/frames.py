"""Helpers for building small DataFrames and comparing results."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from learnlake.operators.frames import create_literal_df
from learnlake.tables import Table


def make_df(spark: SparkSession, table: Table, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return create_literal_df(
        spark,
        ([record.get(column) for column in table.columns] for record in records),
        table.schema,
    )


def records_of(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (
        tuple(record.values()) for record in records_of(df.select(*columns or ["*"]))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the records match, ignoring row order and allowing a small floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_records(actual), _sort_records(expected), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            column
            for column in expected_row
            if not _values_match(actual_row[column], expected_row[column])
        ]
        assert not mismatched_columns, f"{actual_row} != {expected_row}"


def _sort_records(records: list[dict]) -> list[dict]:
    def normalize_value(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    def sort_key(record: dict) -> tuple:
        non_float_values = [
            value for value in record.values() if not isinstance(value, float)
        ]
        return repr(non_float_values), [
            value for value in record.values() if isinstance(value, float)
        ]

    return sorted(
        (
            {column: normalize_value(value) for column, value in record.items()}
            for record in records
        ),
        key=sort_key,
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
