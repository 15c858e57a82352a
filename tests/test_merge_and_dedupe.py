import hashlib
import json

import pytest
from pyspark.sql.functions import col, desc

from learnlake.operators import merge
from learnlake.operators.dedupe import (
    get_first_per_key,
    deduplicate_by_key,
    find_duplicate_values,
)
from learnlake.operators.frames import create_literal_df
from tests.support.frames import get_physical_plan, collect_sorted_tuples
from tests.support.records import time_at

SCHEMA = "key string, a int, b int"


@pytest.fixture
def stored(spark):
    return create_literal_df(
        spark, [("kept", 1, 1), ("both", 1, 1), (None, 1, 1)], SCHEMA
    )


@pytest.fixture
def incoming(spark):
    return create_literal_df(spark, [("both", None, 2), ("new", 2, 2)], SCHEMA)


def test_find_new_rows_excludes_existing_keys(stored, incoming):
    assert collect_sorted_tuples(merge.find_new_rows(stored, incoming, ["key"])) == [
        ("new", 2, 2)
    ]


def test_upsert_overwrites_listed_columns_even_with_null(stored, incoming):
    merged_df = merge.upsert_rows(stored, incoming, ["key"], update=["a"])
    assert collect_sorted_tuples(merged_df) == [
        (None, 1, 1),
        ("both", None, 1),
        ("kept", 1, 1),
        ("new", 2, 2),
    ]
    assert collect_sorted_tuples(
        merge.upsert_rows(merged_df, incoming, ["key"], update=["a"])
    ) == collect_sorted_tuples(merged_df)


def test_upsert_preserves_columns_missing_from_source(stored, incoming):
    merged_df = merge.upsert_rows(stored, incoming.drop("a"), ["key"])
    assert collect_sorted_tuples(merged_df) == [
        (None, 1, 1),
        ("both", 1, 2),
        ("kept", 1, 1),
        ("new", None, 2),
    ]


def test_upsert_handles_empty_source_or_target(stored, incoming):
    assert collect_sorted_tuples(
        merge.upsert_rows(stored.limit(0), incoming, ["key"])
    ) == collect_sorted_tuples(incoming)
    assert collect_sorted_tuples(
        merge.upsert_rows(stored, incoming.limit(0), ["key"])
    ) == collect_sorted_tuples(stored)


def test_update_does_not_insert_rows(stored, incoming):
    assert collect_sorted_tuples(
        merge.update_rows(stored, incoming, ["key"], ["b"])
    ) == [(None, 1, 1), ("both", 1, 2), ("kept", 1, 1)]


def test_delete_keeps_rows_when_predicate_is_null(stored):
    assert collect_sorted_tuples(
        merge.delete_rows(stored, col("key") == "both"), "key"
    ) == [(None,), ("kept",)]


def test_deduplicate_keeps_lowest_row_hash_regardless_of_input_order(spark):
    rows = [
        ("k", "x", None),
        ("k", "y", 1),
        ("k", "y", 1),
        ("k", None, 2),
        (None, "dropped", 0),
    ]

    def hash_row(row):
        fields = {
            name: value
            for name, value in zip(("key", "text", "n"), row, strict=True)
            if value is not None
        }
        return hashlib.sha256(
            json.dumps(fields, separators=(",", ":")).encode()
        ).hexdigest()

    for ordered_rows in (rows, rows[::-1]):
        df = create_literal_df(
            spark, ordered_rows, "key string, text string, n int"
        ).repartition(3)
        assert collect_sorted_tuples(
            deduplicate_by_key(df, ["key"], count_as="copies")
        ) == [(*min(rows[:4], key=hash_row), 4)]


def test_deduplicate_keeps_earlier_row_when_only_microseconds_differ(spark):
    df = create_literal_df(
        spark,
        [("k", time_at(microseconds=2)), ("k", time_at(microseconds=1))],
        "key string, time timestamp",
    )
    assert collect_sorted_tuples(deduplicate_by_key(df, ["key"])) == [
        ("k", time_at(microseconds=1))
    ]


def test_null_keys_count_as_duplicates_only_when_enabled(spark):
    df = create_literal_df(spark, [["a"], ["a"], ["A"], [None], [None]], "key string")
    assert collect_sorted_tuples(find_duplicate_values(df, ["key"])) == [("a",)]
    assert collect_sorted_tuples(
        find_duplicate_values(df, ["key"], nulls_repeat=True)
    ) == [(None,), ("a",)]


def test_get_first_per_key_applies_partial_group_limit_before_shuffle(spark):
    first_rows_df = get_first_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(first_rows_df)
    assert collect_sorted_tuples(first_rows_df) == [(0, 98), (1, 99)]
