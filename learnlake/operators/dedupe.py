"""Duplicate detection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from learnlake.functions import ColumnOrName
from learnlake.functions.identifiers import row_hash
from learnlake.operators.bloom import split_by_bloom_filter
from learnlake.operators.frames import alias_columns, drop_null_keys
from learnlake.operators.joins import semi_join, anti_join_values
from learnlake.runtime.scratch import materialize


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark also applies the rank limit before the shuffle, so even a skewed key shuffles at most one row
    per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep one row per non-null key, chosen deterministically regardless of input order or partitioning.

    The row with the lowest ``row_hash`` is kept. That hash ignores microseconds, so ties are broken by the
    timestamp columns, earliest first. ``count_as`` names an extra column with the input row count per key.

    Duplicates are detected from the key columns alone. Only rows with duplicate keys are fully hashed and compared.
    """
    non_null_df = drop_null_keys(df, key)
    duplicates_df = materialize(
        find_duplicate_values(non_null_df, key), "repeated_keys"
    )
    result_df = non_null_df.selectExpr("*", "1L AS _copies")
    if not duplicates_df.isEmpty():
        result_df = anti_join_values(result_df, duplicates_df).unionByName(
            _select_min_hash_rows(semi_join(non_null_df, duplicates_df), key)
        )
    return (
        result_df.withColumnRenamed("_copies", count_as)
        if count_as
        else result_df.drop("_copies")
    )


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], nulls_repeat: bool = False
) -> DataFrame:
    """Return the distinct duplicated values of ``columns``, excluding those with nulls unless ``nulls_repeat``."""
    candidates_df, _ = split_duplicate_candidates(
        df if nulls_repeat else drop_null_keys(df, columns), columns
    )
    return (
        candidates_df.groupBy(*columns)
        .agg(*alias_columns(_copies="count(*)"))
        .filter("_copies > 1")
        .drop("_copies")
    )


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], reused: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``columns`` and rows known to be unique, shuffling only hashes.

    Set ``reused`` if several jobs read the result, to materialize the duplicate hashes instead of recomputing them.
    """
    hashed_df = df.withColumn("_value_hash", xxhash64(*columns))
    duplicates_df = (
        hashed_df.groupBy("_value_hash")
        .agg(*alias_columns(_holders="count(*)"))
        .filter("_holders > 1")
    )
    hashes_df = duplicates_df.select("_value_hash")
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, materialize(hashes_df, "repeated_hashes") if reused else hashes_df
    )
    return candidates_df.drop("_value_hash"), unique_df.drop("_value_hash")


def _select_min_hash_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    timestamp_cols = [column for column, dtype in df.dtypes if dtype == "timestamp"]
    sort_key = struct(row_hash(df.columns), *timestamp_cols, struct("*").alias("_row"))
    grouped = df.select(*key, sort_key.alias("_ranked")).groupBy(*key)
    return grouped.agg(
        *alias_columns(_winner="min(_ranked)._row", _copies="count(*)")
    ).select("_winner.*", "_copies")
