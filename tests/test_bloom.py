"""Tests that Bloom filter optimizations do not change results."""

import pytest

from learnlake.operators import bloom, merge
from learnlake.operators.frames import create_literal_df
from learnlake.operators.joins import semi_join, anti_join_values
from tests.support.frames import collect_sorted_tuples


@pytest.mark.parametrize(
    ("blocks", "kind"), [(1, "bigint"), (bloom.BLOCKS, "bigint"), (bloom.BLOCKS, "int")]
)
def test_bloom_joins_are_exact_with_nulls_duplicates_mixed_types_and_saturated_filter(
    spark, monkeypatch, blocks, kind
):
    monkeypatch.setattr(bloom, "BLOCKS", blocks)
    df = spark.range(2000).selectExpr("id", "nullif(id % 900, 3) AS key")
    keys_df = spark.range(0, 1200, 3).selectExpr(
        f"CAST(nullif(id, 3) AS {kind}) AS key"
    )
    assert collect_sorted_tuples(
        bloom.bloom_semi_join(df, keys_df)
    ) == collect_sorted_tuples(semi_join(df, keys_df))
    assert collect_sorted_tuples(
        bloom.bloom_anti_join(df, keys_df)
    ) == collect_sorted_tuples(anti_join_values(df, keys_df))


def test_swapping_value_and_null_between_columns_is_detected_as_update(spark):
    schema = "key string, first int, second int"
    target_df = create_literal_df(
        spark, [("a", 1, None), (None, 2, 2), ("c", 3, 3)], schema
    )
    source_df = create_literal_df(
        spark, [("a", None, 1), (None, 2, 4), ("c", 3, 3)], schema
    )
    changes_df = merge.compute_changes(
        *merge.prune_unchanged_rows(target_df, source_df, ["key"]), ["key"]
    )
    assert collect_sorted_tuples(changes_df) == [
        (None, 2, 4, "updated"),
        ("a", None, 1, "updated"),
    ]
