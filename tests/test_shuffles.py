"""Test that wide rows are not shuffled, even when neither join side can be broadcast. All IDs are synthetic."""

import pytest
from pyspark.sql.functions import broadcast

from learnlake.gold.facts import validation_facts
from learnlake.gold.mastery import concept_state
from learnlake.operators.dedupe import find_duplicate_values
from learnlake.quality.quarantine import build_quarantine_entries, exclude_quarantined
from learnlake.quality.rules import make_orphan_finder
from learnlake.runtime.scratch import materialize
from learnlake.silver.evidence import feedback_evidence
from learnlake.silver.taxonomy import map_questions_to_subtopics
from learnlake.tables import Table, gold, silver
from tests.support.frames import make_df, collect_sorted_tuples
from tests.support.records import time_at
from tests.support.shuffles import shuffling_at_most, get_input_size_bytes

ROW_COUNT = 20_000
ID, ID_BYTES = "sha2(string(id), 256)", 64
TEXT_EXPR = "concat(sha2(string(id), 512), sha2(string(-id - 1), 512))"
TIME_EXPR = "timestamp_seconds(1735689600 + id % 3 * 3000000)"
USER_ID_EXPR = "if(id >= 0, 'ada', string(id))"

NOTES_TABLE = Table(
    "silver",
    "notes",
    ("name",),
    "name string, time timestamp, text string",
    partitioned_by="time",
)


@pytest.fixture
def numbers(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return spark.range(0, ROW_COUNT, 1, 2)


def build_table_df(df, table, **column_exprs):
    return table.conform(
        df.selectExpr(
            *(f"{column_exprs.get(name, 'NULL')} AS {name}" for name in table.columns)
        )
    )


def build_notes_df(df, text_expr=TEXT_EXPR):
    return build_table_df(df, NOTES_TABLE, name=ID, time=TIME_EXPR, text=text_expr)


@pytest.mark.parametrize("recompute", [False, True])
def test_refresh_shuffles_only_hashes_of_unchanged_rows(
    spark, numbers, warehouse, recompute
):
    warehouse.replace(NOTES_TABLE, build_notes_df(numbers.filter("id != 1")))
    source_df = build_notes_df(
        numbers.filter("id != 2"), f"if(id = 3, NULL, {TEXT_EXPR})"
    )
    with shuffling_at_most(spark, ID_BYTES * ROW_COUNT):
        counts = (
            warehouse.refresh(NOTES_TABLE, source_df, recompute=True)
            if recompute
            else warehouse.refresh(NOTES_TABLE, source_df)
        )
    assert counts == {"inserted": 1, "updated": 1, "deleted": 1}
    assert collect_sorted_tuples(warehouse.read(NOTES_TABLE)) == collect_sorted_tuples(
        source_df
    )


@pytest.mark.parametrize("load", ["replace", "append"])
def test_full_month_partitions_are_written_without_shuffle(
    spark, numbers, warehouse, load
):
    with shuffling_at_most(spark, 0):
        getattr(warehouse, load)(NOTES_TABLE, build_notes_df(numbers))
    assert collect_sorted_tuples(warehouse.read(NOTES_TABLE)) == collect_sorted_tuples(
        build_notes_df(numbers)
    )


def test_exclude_quarantined_does_not_shuffle_valid_rows(spark, numbers):
    quarantined_df = numbers.filter("id % 100 = 0").selectExpr(
        "'silver.notes' AS source_table", f"{ID} AS record_id"
    )
    with shuffling_at_most(spark, 16 * ROW_COUNT):
        valid_rows = collect_sorted_tuples(
            exclude_quarantined(build_notes_df(numbers), NOTES_TABLE, quarantined_df)
        )
    assert valid_rows == collect_sorted_tuples(
        build_notes_df(numbers.filter("id % 100 != 0"))
    )


def test_hex_strings_compress_to_about_half_a_byte_per_digit(numbers, warehouse):
    warehouse.replace(NOTES_TABLE, build_notes_df(numbers))
    for stored_df in (
        warehouse.read(NOTES_TABLE),
        materialize(build_notes_df(numbers), "notes"),
    ):
        assert get_input_size_bytes(stored_df) < 0.6 * 5 * ID_BYTES * ROW_COUNT


def build_single_learner_df(spark):
    return broadcast(
        make_df(
            spark,
            gold.DIM_LEARNER,
            [{"user_id": "ada", "user_key": 1, "is_current": True}],
        )
    )


def test_validations_join_insights_on_packed_ids(spark, numbers):
    id_exprs = {"insight_id": ID, "validation_id": "sha2(string(-id - 1), 256)"}
    validations_df = build_table_df(
        numbers, silver.VALIDATED_LEARNING_INSIGHTS, user_id=USER_ID_EXPR, **id_exprs
    )
    insights_df = build_table_df(numbers, silver.AI_EXTRACTED_INSIGHTS, insight_id=ID)
    dimension_dfs = (
        make_df(spark, table, [])
        for table in (gold.DIM_TOPIC, gold.DIM_REFERENCE_SOURCE)
    )
    with shuffling_at_most(spark, 2.5 * ID_BYTES * ROW_COUNT):
        facts = collect_sorted_tuples(
            validation_facts(
                validations_df,
                insights_df,
                build_single_learner_df(spark),
                *dimension_dfs,
            ),
            *id_exprs,
        )
    assert facts == collect_sorted_tuples(validations_df, *id_exprs)


def test_evidence_is_aggregated_by_packed_ids(spark, numbers):
    evidence_df = build_table_df(
        numbers, silver.LEARNER_CONCEPT_EVIDENCE, user_id=USER_ID_EXPR, taxonomy_id=ID
    )
    topics_df = broadcast(
        build_table_df(numbers, gold.DIM_TOPIC, taxonomy_id=ID, topic_key="id")
    )
    with shuffling_at_most(spark, ID_BYTES * ROW_COUNT):
        state = collect_sorted_tuples(
            concept_state(evidence_df, build_single_learner_df(spark), topics_df),
            "topic_key",
            "evidence_count",
        )
    assert state == [(topic_key, 1) for topic_key in range(ROW_COUNT)]


def test_quarantine_shuffles_only_duplicate_failures(spark, numbers):
    metadata_exprs = (
        f"'x' AS {name}"
        for name in ("source_table", "rule_name", "severity", "reason", "fingerprint")
    )
    failures_df = numbers.union(numbers.filter("id < 5")).selectExpr(
        *metadata_exprs,
        "string(id) AS record_id",
        f"{TEXT_EXPR} AS raw_record",
        "NULL AS raw_payload",
    )
    with shuffling_at_most(spark, 24 * ROW_COUNT):
        entries = collect_sorted_tuples(
            build_quarantine_entries(failures_df, time_at()), "record_id", "raw_record"
        )
    assert entries == collect_sorted_tuples(
        failures_df.distinct(), "record_id", "raw_record"
    )


def test_foreign_keys_are_checked_with_packed_ids(spark, numbers, warehouse):
    warehouse.replace(NOTES_TABLE, build_notes_df(numbers.filter("id != 7")))
    with shuffling_at_most(spark, 1.5 * ID_BYTES * ROW_COUNT):
        orphan_keys = collect_sorted_tuples(
            make_orphan_finder(NOTES_TABLE)(build_notes_df(numbers), warehouse)
        )
    assert orphan_keys == collect_sorted_tuples(
        build_notes_df(numbers.filter("id = 7")), "name"
    )


def test_duplicates_are_found_without_shuffling_unique_values(spark, numbers):
    duplicates_df = build_notes_df(numbers.filter("id < 5"))
    with shuffling_at_most(spark, 24 * ROW_COUNT):
        duplicate_values = collect_sorted_tuples(
            find_duplicate_values(
                build_notes_df(numbers).union(duplicates_df), ["name"]
            )
        )
    assert duplicate_values == collect_sorted_tuples(duplicates_df, "name")


def test_practice_subtopics_are_shuffled_as_packed_ids(spark, numbers):
    question_exprs = {"question_id": "id", "question_version": "1"}
    questions_df = broadcast(
        build_table_df(
            numbers,
            silver.QUESTION_BANK,
            domain="'d'",
            topic="'t'",
            subtopic="id",
            **question_exprs,
        )
    )
    practice_exprs = {"practice_id": "id div 4", "user_id": "id div 40"}
    attempts_df = build_table_df(
        numbers, silver.PRACTICE_ATTEMPTS, **practice_exprs, **question_exprs
    )
    pre_feedback_df = build_table_df(
        numbers.filter("id = 0"),
        silver.PRE_PRACTICE_FEEDBACK,
        feedback_id="'form'",
        **practice_exprs,
    )
    post_feedback_df = make_df(spark, silver.POST_PRACTICE_FEEDBACK, [])
    with shuffling_at_most(spark, 2 * ID_BYTES * ROW_COUNT):
        subtopics = collect_sorted_tuples(
            feedback_evidence(
                pre_feedback_df, post_feedback_df, attempts_df, questions_df
            ),
            "taxonomy_id",
        )
    assert subtopics == collect_sorted_tuples(
        map_questions_to_subtopics(questions_df.filter("int(question_id) < 4")),
        "taxonomy_id",
    )
