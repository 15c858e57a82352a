import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc

from learnlake.operators.frames import create_literal_df
from learnlake.operators.hierarchy import with_ancestor_paths
from learnlake.operators.numbering import (
    assign_dense_keys,
    add_global_row_number,
    assign_surrogate_keys,
    get_top_n,
)
from tests.support.frames import get_physical_plan, collect_sorted_tuples


def names(spark, *values):
    return create_literal_df(spark, ([value] for value in values), "name string")


def test_global_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [
        f"{prefix}{index}"
        for prefix in ("a", "B", "é", "\U0001f600", "\uffee")
        for index in range(200)
    ]
    random.Random(1).shuffle(values)
    numbered_df = add_global_row_number(
        names(spark, *values), ["name"], "number", after=10
    )
    assert collect_sorted_tuples(numbered_df) == [
        (value, row_number) for row_number, value in enumerate(sorted(values), start=11)
    ]
    assert len(numbered_df.inputFiles()) == 8
    assert "Window" not in get_physical_plan(numbered_df)


def test_global_row_number_handles_empty_input(spark):
    assert add_global_row_number(names(spark), ["name"], "number").collect() == []


def test_equal_natural_keys_share_a_dense_key(spark):
    assert collect_sorted_tuples(
        assign_dense_keys(names(spark, "b", "a", "b"), ["name"], "key")
    ) == [("a", 1), ("b", 2), ("b", 2)]


def test_existing_surrogate_keys_are_preserved_and_new_keys_start_after_max(spark):
    existing_df = create_literal_df(
        spark, [("m", 2), ("gone", 7)], "name string, key bigint"
    )
    incoming_df = names(spark, "z", "m", "a")
    assert collect_sorted_tuples(
        assign_surrogate_keys(incoming_df, existing_df, ["name"], "key")
    ) == [("a", 8), ("m", 2), ("z", 9)]
    assert collect_sorted_tuples(
        assign_surrogate_keys(incoming_df, existing_df.limit(0), ["name"], "key")
    ) == [("a", 1), ("m", 2), ("z", 3)]


def test_get_top_n_applies_limit_before_ranking(spark):
    top_df = get_top_n(spark.range(100), [desc("id")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert collect_sorted_tuples(top_df) == [(1, 99), (2, 98)]


def test_ancestor_paths_are_ordered_from_node_to_root(spark):
    nodes_df = create_literal_df(
        spark, [(1, None), (2, 1), (3, 2), (4, None)], "node int, parent int"
    )
    paths_df = with_ancestor_paths(nodes_df, "node", "parent", levels=3)
    assert collect_sorted_tuples(paths_df, "path") == [
        ([1],),
        ([2, 1],),
        ([3, 2, 1],),
        ([4],),
    ]


def test_ancestor_paths_raise_on_cycle_instead_of_truncating(spark):
    nodes_df = create_literal_df(spark, [(1, 2), (2, 1)], "node int, parent int")
    with pytest.raises(SparkRuntimeException, match="deeper than 3 levels"):
        with_ancestor_paths(nodes_df, "node", "parent", levels=3).collect()
