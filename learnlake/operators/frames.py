"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_as_literals(summary_df: DataFrame) -> DataFrame:
    """Collect a summary with a fixed row count to the driver and return it as a literal DataFrame."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each Column or SQL expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        (
            expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones, using a single aggregation."""
    names_df = create_literal_df(
        next(iter(dfs.values())).sparkSession,
        ([name] for name in dfs),
        f"{label_col} string",
    )
    labeled_dfs = (
        df.selectExpr(f"'{name}' AS {label_col}", "true AS is_row")
        for name, df in dfs.items()
    )
    return (
        union_all([names_df, *labeled_dfs])
        .groupBy(label_col)
        .agg(count("is_row").alias(count_col))
    )


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any ``key`` column. Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in key))
