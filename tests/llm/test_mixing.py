import math
from collections import Counter

import pytest

from learnlake.llm.mixing import (
    compute_document_sizes,
    resample_documents,
    plan_mix,
    assign_weights_round_robin,
)
from learnlake.operators.frames import create_literal_df
from tests.llm.corpora import make_corpus, make_edge_case_rows
from tests.support.frames import get_physical_plan, collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def compute_targets(spark, size_by_source, weights, **options):
    sizes_df = create_literal_df(
        spark,
        [(0, *entry) for entry in size_by_source.items()],
        "doc_id long, source string, size long",
    )
    plan_df = plan_mix(
        sizes_df,
        create_literal_df(spark, weights, "source string, weight double"),
        seeds=[0],
        **options
    )
    return dict(collect_sorted_tuples(plan_df, "source", "target"))


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    size_by_source = {"a": 10, "b": 90, "c": 200, None: 100}
    weights = [("a", 5.0), ("b", 2.0), ("c", 2.0), (None, 1.0)]
    targets = compute_targets(spark, size_by_source, weights, scale=1.5, max_rate=2)
    assert targets == pytest.approx({"a": 20, "b": 180, "c": 800 / 3, None: 400 / 3})


def test_unweighted_or_empty_sources_get_zero_target_even_if_budget_is_unmet(spark):
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("c", None),
        ("d", -1.0),
        ("empty", 9.0),
        ("absent", 9.0),
    ]
    targets = compute_targets(
        spark,
        {"a": 10, "b": 10, "c": 10, "d": 10, "empty": 0},
        weights,
        scale=1,
        max_rate=2,
    )
    assert targets == {"a": 20, "b": 0, "c": 0, "d": 0, "empty": 0}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "s10", "s2", "\uff5e", "𝔘", None]
    sizes_df = create_literal_df(
        spark, [(source,) for source in sources * 2], "source string"
    )
    assert dict(
        collect_sorted_tuples(assign_weights_round_robin(sizes_df, [5, 2, 1]))
    ) == dict(zip(sources, [5, 2, 1] * 3))


def test_copy_count_is_floor_or_ceil_of_rate_regardless_of_partitioning(
    spark, either_join
):
    sizes_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'up', 'down') AS source", "1 + id % 7 AS size"
    )
    weights_df = create_literal_df(
        spark, [("up", 3.0), ("down", 1.0)], "source string, weight double"
    )
    plan_df = plan_mix(sizes_df, weights_df, scale=1, max_rate=4, seeds=[7])
    mixed_rows = collect_sorted_tuples(
        resample_documents(sizes_df, plan_df), "source", "doc_id", "size", "copy_number"
    )
    assert mixed_rows == collect_sorted_tuples(
        resample_documents(sizes_df.repartition(5), plan_df),
        "source",
        "doc_id",
        "size",
        "copy_number",
    )
    assert len(set(mixed_rows)) == len(mixed_rows)
    for source, rate, target in collect_sorted_tuples(
        plan_df, "source", "rate", "target"
    ):
        copy_counts = Counter(
            doc_id for row_source, doc_id, _, _ in mixed_rows if row_source == source
        )
        assert set(copy_counts.values()) == {math.floor(rate), math.ceil(rate)} - {0}
        assert sum(
            size for row_source, _, size, _ in mixed_rows if row_source == source
        ) == pytest.approx(target, rel=0.06)


def test_seed_selection_keeps_small_sources_close_to_target(spark):
    sizes_df = spark.range(200).selectExpr(
        "id AS doc_id", "string(id % 20) AS source", "50 + pmod(hash(id), 900) AS size"
    )
    plan_df = plan_mix(
        sizes_df, assign_weights_round_robin(sizes_df, [1]), scale=0.6, max_rate=2
    )
    sampled_size_by_source = dict(
        collect_sorted_tuples(
            resample_documents(sizes_df, plan_df).groupBy("source").sum("size")
        )
    )
    assert sampled_size_by_source == pytest.approx(
        dict(collect_sorted_tuples(plan_df, "source", "target")), rel=0.1
    )


def test_resamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (doc_id, text, None if i % 2 else "web")
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    documents_df = make_corpus(spark, rows, SCHEMA)
    sizes_df = compute_document_sizes(documents_df)
    mixed_df = resample_documents(
        documents_df,
        plan_mix(
            sizes_df, assign_weights_round_robin(sizes_df, [1]), scale=2, max_rate=2
        ),
    )
    assert mixed_df.columns == [*documents_df.columns, "copy_number"]
    assert Counter(collect_sorted_tuples(mixed_df)) == Counter(
        (*row, copy_number)
        for row in collect_sorted_tuples(documents_df)
        for copy_number in (1, 2)
    )
    assert "Python" not in get_physical_plan(mixed_df)


def test_handles_empty_corpus(spark):
    documents_df = make_corpus(spark, [], SCHEMA)
    sizes_df = compute_document_sizes(documents_df)
    assert resample_documents(
        documents_df,
        plan_mix(
            sizes_df, assign_weights_round_robin(sizes_df, [1]), scale=1, max_rate=2
        ),
    ).isEmpty()
