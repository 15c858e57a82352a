"""Semi and anti joins that use a Bloom filter to avoid shuffling large, wide tables.

When the lookup values are too large to broadcast, a join shuffles and sorts every row. A Bloom filter of the values
has a bounded size and can always be broadcast, and only the rows that pass it need the exact join. The false positive
rate grows with the number of values, which affects performance but never the result.

Both inputs are read more than once, so both should be plain scans. Comparisons are null-safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from learnlake.operators.frames import alias_columns
from learnlake.operators.joins import semi_join, anti_join_values

# Each value sets one bit per word of its block. This 4 MB filter has a 1/300 false positive rate at two million values.
BLOCKS = 1 << 17
_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")


def split_by_bloom_filter(
    df: DataFrame, values_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and definite non-matches, comparing on the columns of ``values_df``."""
    if df.select(*values_df.columns).dtypes != values_df.dtypes:
        # Equal values of different types hash differently, so nothing can be ruled out.
        return df, df.limit(0)
    hash_cols = alias_columns(_hash=xxhash64(*values_df.columns))
    block_expr = f"shiftright(_hash, 32) & {BLOCKS - 1}"
    masks = {
        word: f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i, word in enumerate(_WORD_COLUMNS)
    }
    word_aggs = alias_columns(
        **{word: f"bit_or({mask})" for word, mask in masks.items()}
    )
    bloom_df = (
        values_df.select(*hash_cols)
        .groupBy(*alias_columns(_block=block_expr))
        .agg(*word_aggs)
    )
    is_set = expr(
        " AND ".join(
            [
                f"_block = ({block_expr})",
                *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
            ]
        )
    )
    probe_df = df.select("*", *hash_cols)
    candidates_df, unmatched_df = (
        probe_df.join(broadcast(bloom_df), is_set, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df.drop("_hash"), unmatched_df.drop("_hash")


def bloom_semi_join(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the same rows as ``semi_join``, shuffling only those that pass the Bloom filter."""
    candidates_df, _ = split_by_bloom_filter(df, values_df)
    return semi_join(candidates_df, values_df)


def bloom_anti_join(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Return the same rows as ``anti_join_values``, shuffling only those that pass the Bloom filter."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, values_df)
    return unmatched_df.unionByName(anti_join_values(candidates_df, values_df))
