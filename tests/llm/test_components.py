import random
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from learnlake.llm import components
from learnlake.llm.components import connected_components
from learnlake.llm.lookup import LookupTable
from learnlake.operators.frames import create_literal_df
from tests.llm.corpora import compute_expected_components
from tests.support.frames import get_physical_plan, collect_sorted_tuples


def assert_components(spark, edges, node_type="long"):
    actual = collect_sorted_tuples(
        connected_components(
            create_literal_df(spark, edges, f"a {node_type}, b {node_type}")
        )
    )
    valid_edges = [(a, b) for a, b in edges if a != b and None not in (a, b)]
    expected = compute_expected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    assert [node for node, _ in actual] == sorted(expected)
    assert all(component in expected[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_finds_components_of_random_graph(spark, either_join):
    rng = random.Random(1)
    assert_components(
        spark, [(rng.randrange(90), rng.randrange(90)) for _ in range(50)]
    )


def test_ignores_self_loops_nulls_and_duplicate_edges(spark):
    assert_components(
        spark,
        [("a", "b"), ("b", "a"), ("a", "b"), ("c", "c"), ("d", None), (None, None)],
        "string",
    )
    assert_components(spark, [])


def test_converges_in_one_iteration_for_star_graph_and_few_for_path_graph(
    spark, monkeypatch
):
    seeds, original_merges = [], components._merges
    monkeypatch.setattr(
        components,
        "_merges",
        lambda edges, seed: seeds.append(seed) or original_merges(edges, seed),
    )
    assert_components(spark, [(0, leaf) for leaf in range(1, 500)])
    assert seeds == [0]
    assert_components(spark, [(node, node + 1) for node in range(300)])
    assert max(seeds) < 10


def test_lookup_join_salts_skewed_key_above_broadcast_threshold(
    spark, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "'mine' AS salt"
    )
    joined_df = LookupTable(
        spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value"), "key"
    ).join(skewed_df, ["id"], "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    actual = collect_sorted_tuples(
        joined_df.select("key", "value", "salt", spark_partition_id())
    )
    assert len(actual) == 9000
    assert all(
        (value, salt) == (None if key % 2 else -key, "mine")
        for key, value, salt, _ in actual
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2000
