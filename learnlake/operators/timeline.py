"""Skew-tolerant window functions that handle keys too large for a single task.

A regular window partitioned by key sorts all of a key's rows in one task. Here, rows are first counted per key.
Skewed keys are range-partitioned into slices of similar size, as in a distributed sort, which spreads out both
hot keys and bursts of rows with the same timestamp. State from other slices is computed from one summary row
per slice and added to each slice as one extra row. Slices are then processed independently.

The choice of keys and slice boundaries affects only the distribution of work, never the result. All ordering
is ascending with nulls first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    isnull,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from learnlake.operators.frames import alias_columns, union_all
from learnlake.runtime.scratch import materialize

# Keys with more than LARGE_KEY_ROWS rows are sliced, limited to the SLICED_KEYS largest. Any other key is
# either small or accounts for less than 1 / SLICED_KEYS of all rows.
LARGE_KEY_ROWS = 10_000
SLICED_KEYS = 10_000

# Rows are first counted in this many hash buckets. A bucket below the threshold cannot contain a skewed key.
_KEY_BUCKETS = 1 << 14


def add_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
    steps: DataFrame | None = None,
) -> DataFrame:
    """Compute running aggregates of ``measures`` per key, up to and including the current row.

    Args:
        agg_func: An aggregate that can be reapplied to its own partial results, such as ``sum`` or ``max``.
        steps: Additional rows that contribute to the aggregates of strictly later rows but are not returned.
    """
    agg_exprs = [agg_func(measure).alias(measure) for measure in measures]
    flagged_df = df.selectExpr("*", "false AS _is_step")
    if steps is not None:
        flagged_df = union_all([flagged_df, steps.selectExpr("*", "true AS _is_step")])
    sort_cols = [*order_by, "_is_step"]

    def slice_with_prefix_aggregates(skewed_df: DataFrame) -> DataFrame:
        if steps is not None:
            aggregated_steps_df = (
                skewed_df.filter("_is_step").groupBy(*key, *sort_cols).agg(*agg_exprs)
            )
            skewed_df = union_all(
                [skewed_df.filter("NOT _is_step"), aggregated_steps_df]
            )
        sliced_df = _assign_range_slices(skewed_df, key, sort_cols)
        preceding_window = (
            Window.partitionBy(*key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals_df = sliced_df.groupBy(*key, "_slice").agg(*agg_exprs)
        prefix_df = totals_df.withColumns(
            {measure: agg_func(measure).over(preceding_window) for measure in measures}
        )
        return union_all([sliced_df, prefix_df])

    # Prefix aggregate rows are null in every sort column, so they sort first within their slice.
    slice_window = Window.partitionBy(*key, "_slice").orderBy(*sort_cols)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _split_skewed_keys(flagged_df, key, slice_with_prefix_aggregates)
        .withColumns(
            {measure: agg_func(measure).over(running_window) for measure in measures}
        )
        .filter("NOT _is_step")
        .drop("_slice", "_is_step")
    )


def add_row_number_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key, equivalent to ``row_number``."""
    return add_running_aggregates(df.withColumn(name, lit(1)), key, order_by, [name])


def add_lead_value(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the next row's ``value`` within each key, equivalent to ``lead``. Tied rows must have the same value."""

    def slice_with_boundary_rows(skewed_df: DataFrame) -> DataFrame:
        sliced_df = _assign_range_slices(skewed_df, key, order_by)
        first_values_df = sliced_df.groupBy(*key, "_slice").agg(
            *alias_columns(_value=min_by("_value", struct(*order_by)))
        )
        next_slice_value = lead("_value").over(
            Window.partitionBy(*key).orderBy("_slice")
        )
        return union_all(
            [sliced_df, first_values_df.withColumn("_value", next_slice_value)]
        )

    flagged_df = df.selectExpr("*", f"{value} AS _value", "true AS _is_row")
    slice_window = Window.partitionBy(*key, "_slice").orderBy(
        asc_nulls_last("_is_row"), *order_by
    )
    return (
        _split_skewed_keys(flagged_df, key, slice_with_boundary_rows)
        .withColumn(name, lead("_value").over(slice_window))
        .filter("_is_row")
        .drop("_slice", "_is_row", "_value")
    )


def add_validity_periods(
    versions_df: DataFrame, key: Sequence[str], time: str
) -> DataFrame:
    """Add SCD Type 2 ``valid_from``, ``valid_to`` and ``is_current``. A version is valid until its key's next one."""
    periods_df = add_lead_value(versions_df, key, [time], value=time, name="valid_to")
    return periods_df.withColumns(
        {"valid_from": col(time), "is_current": isnull("valid_to")}
    )


def _split_skewed_keys(
    df: DataFrame, key: Sequence[str], slice_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``slice_func`` to the rows of skewed keys and assign every other key a single ``_slice``."""
    hash_expr = f"xxhash64({', '.join(key)})"
    bucket_expr = f"({hash_expr} & {_KEY_BUCKETS - 1})"
    large_buckets = _find_frequent_values(df, bucket_expr, _KEY_BUCKETS)
    skewed_hashes = (
        _find_frequent_values(
            df.filter(_is_in(bucket_expr, large_buckets)), hash_expr, SLICED_KEYS
        )
        if large_buckets
        else []
    )
    unsliced_df = df.selectExpr("*", "0 AS _slice")
    if not skewed_hashes:
        return unsliced_df
    is_skewed = _is_in(hash_expr, skewed_hashes)
    return union_all([unsliced_df.filter(~is_skewed), slice_func(df.filter(is_skewed))])


def _find_frequent_values(df: DataFrame, int_expr: str, limit: int) -> list[int]:
    """Return up to ``limit`` values of ``int_expr`` found in more than LARGE_KEY_ROWS rows, most frequent first."""
    counts_df = df.groupBy(*alias_columns(value=int_expr)).agg(
        *alias_columns(size="count(*)")
    )
    return [
        row.value
        for row in counts_df.filter(f"size > {LARGE_KEY_ROWS}")
        .orderBy(desc("size"))
        .take(limit)
    ]


def _is_in(int_expr: str, values: Sequence[int]) -> Column:
    return expr(f"{int_expr} IN ({', '.join(f'{value}L' for value in values)})")


def _assign_range_slices(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``_slice``. Boundaries are sampled, so the result is materialized before reuse."""
    partitioned_df = df.repartitionByRange(*key, *order_by, xxhash64(*df.columns))
    return materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
