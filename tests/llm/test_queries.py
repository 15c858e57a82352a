"""Validate the production queries on generated tables against reference SQL, brute force and held-out labels."""

import re
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from learnlake.llm import queries
from tests.llm.test_simhash import brute_force_groups
from tests.support.expected import ExpectedResults
from tests.support.frames import assert_same_records, records_of, collect_sorted_tuples

pytestmark = pytest.mark.slow

SQL_FILE_BY_QUERY = {
    queries.rule_verdicts: "text_measurements",
    queries.source_mix: "source_targets",
    queries.archived_pages: "archived_page_records",
    queries.url_verdicts: "longest_url_rules",
    queries.repeated_passages: "words_left_after_repeats",
    queries.license_labels: "license_family_mentions",
}


@pytest.fixture(scope="module")
def data_dir(test_data) -> str:
    return str(test_data / "sf0.01")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


@pytest.mark.parametrize("query", SQL_FILE_BY_QUERY, ids=lambda query: query.__name__)
def test_sql_expressible_columns_match_reference_sql(spark, data_dir, query):
    expected = ExpectedResults(data_dir).records(SQL_FILE_BY_QUERY[query])
    actual_df = query(spark, data_dir)
    assert_same_records(
        records_of(actual_df.select(actual_df.columns[: len(expected[0])])), expected
    )


def test_non_base_rules_reject_only_low_quality_documents(spark, data_dir):
    quality_by_id = read_column_by_id(data_dir, "labels", "quality")
    actual = collect_sorted_tuples(
        queries.rule_verdicts(spark, data_dir), "doc_id", "base_failed", "kept"
    )
    assert all(
        kept == (quality_by_id[doc_id] == 1 and not base_failed)
        for doc_id, base_failed, kept in actual
        if doc_id in quality_by_id
    )


def test_ablation_counts_reconcile_with_rule_failures(spark, data_dir):
    failures = [
        failed_rules
        for (failed_rules,) in collect_sorted_tuples(
            queries.rule_verdicts(spark, data_dir), "failed_rules"
        )
    ]
    for rule, n_failed, n_recovered, _ in collect_sorted_tuples(
        queries.rule_ablations(spark, data_dir)
    ):
        assert (
            n_recovered
            <= n_failed
            == sum(rule in failed_rules.split(",") for failed_rules in failures)
        )


def test_source_mix_samples_whole_documents_and_approximates_targets(spark, data_dir):
    actual = collect_sorted_tuples(
        queries.source_mix(spark, data_dir), "source", "target", "size", "taken"
    )
    assert all(sampled_size in (0, size, 2 * size) for *_, size, sampled_size in actual)
    for source, target in {row[:2] for row in actual}:
        assert sum(row[3] for row in actual if row[0] == source) == pytest.approx(
            target, rel=0.05
        )


def test_simhash_groups_match_brute_force(spark, data_dir):
    expected = brute_force_groups(
        read_column_by_id(data_dir, "documents", "text").items()
    )
    actual = collect_sorted_tuples(queries.simhash_groups(spark, data_dir))
    assert actual == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = list(
        map(normalize_text, read_column_by_id(data_dir, "benchmark", "text").values())
    )
    text_by_id = {
        doc_id: normalize_text(text)
        for doc_id, text in read_column_by_id(data_dir, "documents", "text").items()
    }
    expected = sorted(
        (doc_id, any(item in text for item in items))
        for doc_id, text in text_by_id.items()
    )
    assert (
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_classifier_is_accurate_on_held_out_set_without_label_leakage(spark, data_dir):
    quality_by_id = read_column_by_id(data_dir, "labels", "quality")
    predictions = collect_sorted_tuples(queries.quality_scores(spark, data_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    assert all(predicted == (score >= 0.3) for *_, score, predicted in predictions)
    is_correct = [
        predicted == quality_by_id[doc_id]
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in quality_by_id
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0

    documents_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(col("quality") - queries.is_held_out().cast("int"))
    )
    rescored_df = queries.classify_by_labels(
        documents_df.select("doc_id", "text").repartition(5), flipped_labels_df
    )
    assert collect_sorted_tuples(rescored_df, "doc_id", "score") == [
        (doc_id, score) for doc_id, _, score, _ in predictions
    ]
