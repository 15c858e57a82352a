"""Skew-tolerant joins against lookup tables with one row per key.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
shuffle. A side that was just grouped by the join key does not, because the join reuses its partitioning,
so the hot key ends up in a single task. These joins use null-safe equality, which partitions by different
expressions than the aggregation did. The aggregated side, already small, is shuffled again and AQE can
still split the join. Spark still broadcasts that side instead when it is small enough.

Null keys match each other. Filter them out of the lookup table if they should not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` using a null-safe join on ``key``."""
    key_aliases = {column: f"_matched_{column}" for column in key}
    join_condition = expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the rows that match one of the distinct rows of ``values_df``, joining on all its columns."""
    return lookup_join(df, values_df, values_df.columns, "left_semi")


def anti_join_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the rows that match none of the distinct rows of ``values_df``, joining on all its columns."""
    return lookup_join(df, values_df, values_df.columns, "left_anti")


def flag_matching(df: DataFrame, values_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows with a match in ``values_df``, whose rows must be distinct."""
    joined_df = lookup_join(
        df, values_df.withColumn(flag_col, lit(True)), values_df.columns
    )
    return joined_df.withColumn(flag_col, isnotnull(flag_col))
