"""Shuffle size tests for attempt numbering and practice evidence with auto-broadcast disabled. All IDs are synthetic."""

import pytest
from pyspark.sql.functions import broadcast, expr

from learnlake.functions.identifiers import hash_id
from learnlake.silver.activity import grade_attempts
from learnlake.silver.evidence import practice_evidence
from learnlake.tables import silver
from learnlake.vocabulary import PRACTICE_EVENT
from tests.support.frames import collect_sorted_tuples
from tests.support.shuffles import shuffling_at_most
from tests.test_shuffles import ID, ID_BYTES, ROW_COUNT, build_table_df

QUESTION_KEY_EXPRS = {"question_id": "id % 50", "question_version": "1"}


@pytest.fixture
def numbers(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return spark.range(0, ROW_COUNT, 1, 2)


def test_attempt_numbering_shuffles_only_retried_questions(spark, numbers):
    answer_expr = """struct(string(id % 50) AS question_id, 1 AS question_version, 'A' AS selected_option_letter,
                       0 AS hints_used, 9 AS attempt_duration_seconds)"""
    first_retry_id = ROW_COUNT - 100
    events_df = numbers.selectExpr(
        f"{ID} AS event_id",
        f"string(id % {first_retry_id}) AS user_id",
        "'session' AS session_id",
        "timestamp_seconds(id) AS event_time",
        f"'{PRACTICE_EVENT}' AS event_type",
        f"struct('practice' AS practice_id, array({answer_expr}) AS answers) AS payload",
    )
    questions_df = broadcast(
        build_table_df(
            numbers.filter("id < 50"), silver.QUESTION_BANK, **QUESTION_KEY_EXPRS
        )
    )
    with shuffling_at_most(spark, 24 * ROW_COUNT):
        attempts = collect_sorted_tuples(
            grade_attempts(events_df, questions_df), "event_id", "attempt_number"
        )
    assert attempts == collect_sorted_tuples(
        numbers.selectExpr(
            f"{ID} AS event_id", f"if(id < {first_retry_id}, 1, 2) AS number"
        )
    )


def test_practice_evidence_does_not_shuffle_derivable_attempt_ids(spark, numbers):
    taxonomy_exprs = {"domain": "'d'", "topic": "'t'", "subtopic": "id"}
    questions_df = build_table_df(
        numbers.filter("id < 50"),
        silver.QUESTION_BANK,
        **taxonomy_exprs,
        **QUESTION_KEY_EXPRS,
    )
    base_attempts_df = build_table_df(
        numbers,
        silver.PRACTICE_ATTEMPTS,
        event_id="id",
        attempt_number="1",
        **QUESTION_KEY_EXPRS,
    )
    mixed_id_expr = """CASE event_id WHEN '0' THEN NULL WHEN '1' THEN '' WHEN '2' THEN 'by hand'
                                WHEN '3' THEN upper(usual) WHEN '4' THEN reverse(usual) ELSE usual END"""
    derived_id = hash_id("event_id", "question_id", "attempt_number")
    attempts_df = (
        base_attempts_df.withColumn("usual", derived_id)
        .withColumn("attempt_id", expr(mixed_id_expr))
        .drop("usual")
    )
    with shuffling_at_most(spark, ID_BYTES / 2 * ROW_COUNT):
        evidence = collect_sorted_tuples(
            practice_evidence(attempts_df, questions_df), "event_id", "attempt_id"
        )
    assert evidence == collect_sorted_tuples(attempts_df, "event_id", "attempt_id")
