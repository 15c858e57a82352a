"""Shuffle size tests for fact tables when the learner dimension is too large to broadcast. All IDs are synthetic."""

import pytest
from pyspark.sql.functions import broadcast

from learnlake.gold.facts import attempt_facts, validation_facts
from learnlake.gold.mastery import concept_state
from learnlake.operators.frames import create_literal_df
from learnlake.tables import gold, silver
from tests.support.frames import make_df, collect_sorted_tuples
from tests.support.shuffles import shuffling_at_most
from tests.test_shuffles import ID, ID_BYTES, ROW_COUNT, TIME_EXPR, build_table_df

LEARNER_EXPR = "id % 10"
INSIGHT_ID_EXPR = "sha2(id || '||loops', 256)"


@pytest.fixture
def numbers(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return spark.range(0, ROW_COUNT, 1, 2)


@pytest.fixture
def learners(numbers):
    return build_table_df(
        numbers.filter("id < 10"),
        gold.DIM_LEARNER,
        user_id="id",
        user_key="id",
        is_current="true",
    )


def make_validation_facts(spark, validations_df, insights_df, learners_df):
    empty_dim_dfs = (
        make_df(spark, table, [])
        for table in (gold.DIM_TOPIC, gold.DIM_REFERENCE_SOURCE)
    )
    return validation_facts(validations_df, insights_df, learners_df, *empty_dim_dfs)


def test_dimension_joins_do_not_shuffle_attempt_ids(spark, numbers, learners):
    column_exprs = {
        "user_id": LEARNER_EXPR,
        "event_id": "id",
        "question_id": "'q'",
        "attempt_number": "1",
    }
    attempts_df = build_table_df(
        numbers,
        silver.PRACTICE_ATTEMPTS,
        attempt_id="sha2(id || '||q||1', 256)",
        **column_exprs,
    )
    questions_df = make_df(spark, silver.QUESTION_BANK, [])
    topics_df = make_df(spark, gold.DIM_TOPIC, [])
    with shuffling_at_most(spark, ID_BYTES * ROW_COUNT):
        facts = collect_sorted_tuples(
            attempt_facts(
                attempts_df.localCheckpoint(), questions_df, learners, topics_df
            ),
            "attempt_id",
        )
    assert facts == collect_sorted_tuples(attempts_df, "attempt_id")


def test_insight_join_does_not_shuffle_validations_with_matching_timestamps(
    spark, numbers, learners
):
    id_exprs = {
        "insight_id": INSIGHT_ID_EXPR,
        "validation_id": f"sha2({INSIGHT_ID_EXPR} || '||book', 256)",
    }
    column_exprs = {
        "user_id": LEARNER_EXPR,
        "event_id": "id",
        "dynamic_concept_name": "'loops'",
        "reference_id": "'book'",
    }
    validations_df = build_table_df(
        numbers,
        silver.VALIDATED_LEARNING_INSIGHTS,
        validation_time=TIME_EXPR,
        **id_exprs,
        **column_exprs,
    )
    insights_df = build_table_df(
        numbers,
        silver.AI_EXTRACTED_INSIGHTS,
        insight_id=INSIGHT_ID_EXPR,
        extracted_at=TIME_EXPR,
    )
    with shuffling_at_most(spark, 2 * ID_BYTES * ROW_COUNT):
        facts = collect_sorted_tuples(
            make_validation_facts(spark, validations_df, insights_df, learners),
            *id_exprs,
            "extracted_at",
        )
    assert facts == collect_sorted_tuples(validations_df, *id_exprs, "validation_time")


def test_validation_facts_match_inner_join_for_missing_duplicate_and_redated_insights(
    spark, learners
):
    def make_input_df(*rows):
        return create_literal_df(spark, rows, "id int, second int")

    id_exprs = {"insight_id": INSIGHT_ID_EXPR, "user_id": "coalesce(id, 0)"}
    timestamp_expr = "timestamp_seconds(second)"
    validation_times_df = make_input_df(
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, None),
        (6, 1),
        (6, 2),
        (7, 1),
        (7, 1),
        (8, 1),
    )
    insight_times_df = make_input_df(
        (None, 1),
        (2, 1),
        (2, 1),
        (3, 2),
        (4, None),
        (5, 1),
        (6, 1),
        (7, 1),
        (8, 1),
        (8, 2),
        (9, 1),
    )
    validations_df = build_table_df(
        validation_times_df,
        silver.VALIDATED_LEARNING_INSIGHTS,
        validation_id="id",
        validation_time=timestamp_expr,
        **id_exprs,
    )
    insights_df = build_table_df(
        insight_times_df,
        silver.AI_EXTRACTED_INSIGHTS,
        extracted_at=timestamp_expr,
        **id_exprs,
    )
    compared_columns = (
        "insight_id",
        "validation_id",
        "validation_time",
        "extracted_at",
    )
    facts = collect_sorted_tuples(
        make_validation_facts(spark, validations_df, insights_df, learners),
        *compared_columns,
    )
    assert len(facts) == 11
    assert facts == collect_sorted_tuples(
        validations_df.join(insights_df, "insight_id"), *compared_columns
    )


def test_concept_aggregation_shuffles_shortened_taxonomy_ids(spark, numbers, learners):
    taxonomy_id_expr = "sha2(string(id % 2000), 256)"
    evidence_df = build_table_df(
        numbers,
        silver.LEARNER_CONCEPT_EVIDENCE,
        user_id="id div 2000",
        taxonomy_id=taxonomy_id_expr,
    )
    topics_df = broadcast(
        build_table_df(
            numbers.filter("id < 2000"), gold.DIM_TOPIC, taxonomy_id=ID, topic_key="id"
        )
    )
    with shuffling_at_most(spark, 0.75 * ID_BYTES * ROW_COUNT):
        state_rows = collect_sorted_tuples(
            concept_state(evidence_df, learners, topics_df),
            "user_key",
            "topic_key",
            "evidence_count",
        )
    assert state_rows == [
        (user_key, topic_key, 1) for user_key in range(10) for topic_key in range(2000)
    ]
