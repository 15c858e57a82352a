"""Row numbering and surrogate key generation without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from learnlake.functions import ColumnOrName
from learnlake.operators.joins import lookup_join
from learnlake.operators.merge import find_new_rows
from learnlake.runtime.scratch import materialize

# monotonically_increasing_id stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33
_PARTITION_ID_EXPR = f"CAST(shiftright(_place, {_POSITION_BITS}) AS int)"
_POSITION_EXPR = f"(_place & {2**_POSITION_BITS - 1})"


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, ordered by ``order_by``, which must have no ties.

    Each range partition is sorted and numbered by its own task. Spark resamples the range boundaries on
    every execution, so the partitions are materialized before their row counts are converted to offsets.
    Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), name
    )
    row_counts = dict(indexed_df.groupBy(expr(_PARTITION_ID_EXPR)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_EXPR}]"
    )
    return indexed_df.withColumn(
        name, expr(f"{offset_expr} + {_POSITION_EXPR} + 1")
    ).drop("_place")


def assign_dense_keys(
    df: DataFrame, natural_key: Sequence[str], name: str
) -> DataFrame:
    """Assign consecutive keys from 1 in natural key order. Rows with the same natural key get the same key."""
    return lookup_join(
        df,
        add_global_row_number(df.select(*natural_key).distinct(), natural_key, name),
        natural_key,
    )


def assign_surrogate_keys(
    df: DataFrame, existing_df: DataFrame | None, natural_key: Sequence[str], name: str
) -> DataFrame:
    """Reuse existing surrogate keys and assign new ones after the current maximum, in natural key order."""
    max_key = None if existing_df is None else existing_df.agg(F.max(name)).first()[0]
    if max_key is None:
        return add_global_row_number(df, natural_key, name)
    matched_df = df.join(existing_df.select(*natural_key, name), list(natural_key))
    return add_global_row_number(
        find_new_rows(existing_df, df, natural_key), natural_key, name, max_key
    ).unionByName(matched_df)


def get_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by ``order_by``, with a 1-based ``list_position`` column."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.selectExpr(
        "CAST(monotonically_increasing_id() + 1 AS int) AS list_position", "*"
    )
