"""Silver transformations for learner activity: tutoring events and graded practice attempts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from learnlake.functions.identifiers import hash_id
from learnlake.operators.dedupe import split_duplicate_candidates
from learnlake.operators.timeline import add_row_number_per_key
from learnlake.runtime.scratch import materialize
from learnlake.tables import silver
from learnlake.vocabulary import PRACTICE_EVENT, TUTORING_EVENT


def clean_events(
    events: DataFrame, event_types: Sequence[str] = (TUTORING_EVENT,)
) -> DataFrame:
    """Normalize events, derive their date and hour, and filter to the given event types."""
    cleaned = events.selectExpr(
        "event_id",
        "user_id",
        "session_id",
        "lower(trim(event_type)) AS event_type",
        "event_time",
        "ingestion_time",
        "lower(trim(source_system)) AS source_system",
        "to_date(event_time) AS event_date",
        "hour(event_time) AS event_hour",
        "payload IS NOT NULL AS payload_valid",
        "if(payload IS NOT NULL, 'processed', 'failed') AS processing_status",
    )
    return cleaned.filter(col("event_type").isin(*event_types))


def explode_submitted_answers(events: DataFrame) -> DataFrame:
    """Explode practice events into one row per answer, keeping nulls and duplicates. Positions are 1-based."""
    event_columns = ("event_id", "user_id", "session_id", "event_time")
    return (
        events.filter(f"event_type = '{PRACTICE_EVENT}'")
        .selectExpr(
            *event_columns,
            "payload.practice_id",
            "posexplode(payload.answers) AS (position, answer)",
        )
        .selectExpr(
            *event_columns, "practice_id", "position + 1 AS answer_position", "answer.*"
        )
    )


def grade_answers(
    answers: DataFrame, questions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Grade each answer against the answer key of the matching question version.

    If the option letter or question version is missing, ``is_correct`` is null and ``score`` is 0. Any
    ``extra_columns`` are taken from ``questions`` in the same join.
    """
    answer_key = questions.select(
        *silver.QUESTION_BANK.key, "correct_option_letter", *extra_columns
    )
    return answers.join(answer_key, list(silver.QUESTION_BANK.key), "left").selectExpr(
        *answers.columns,
        *extra_columns,
        "selected_option_letter = correct_option_letter AS is_correct",
        "if(selected_option_letter = correct_option_letter, 1D, 0D) AS score",
    )


def attempt_id() -> Column:
    """Build the attempt id by hashing the event id, question id and attempt number."""
    return hash_id("event_id", "question_id", "attempt_number")


def grade_attempts(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Grade every submitted answer and assign attempt numbers per learner and question."""
    # Numbering scans the answers more than once, so materialize them to avoid reparsing the payloads.
    answers = materialize(explode_submitted_answers(events), "answers")
    keys = ["user_id", "question_id"]
    order_by = ["attempt_time", "event_id", "answer_position"]
    # A learner's only answer to a question is always attempt 1, so those rows can skip the shuffle.
    retry_candidates, single_attempts = split_duplicate_candidates(
        answers.withColumnRenamed("event_time", "attempt_time"), keys, reused=True
    )
    numbered_singles = single_attempts.withColumn("attempt_number", lit(1))
    attempts = add_row_number_per_key(
        retry_candidates, keys, order_by, "attempt_number"
    ).unionByName(numbered_singles)
    return silver.PRACTICE_ATTEMPTS.conform(
        grade_answers(attempts, questions).withColumn("attempt_id", attempt_id())
    )


def classify_attempt_changes(
    previous_attempts: DataFrame, current_attempts: DataFrame
) -> DataFrame:
    """Classify each attempt after a refresh as new, renumbered or unchanged.

    ``attempt_id`` depends on the attempt number, so the two loads are joined on event id and answer position instead.
    """
    previous_numbers = previous_attempts.selectExpr(
        "event_id", "answer_position", "attempt_number AS previous_attempt_number"
    )
    return current_attempts.join(
        previous_numbers, ["event_id", "answer_position"], "left"
    ).selectExpr(
        "attempt_id",
        "event_id",
        "user_id",
        "question_id",
        "attempt_time",
        "score",
        "attempt_number",
        "previous_attempt_number",
        """CASE WHEN previous_attempt_number IS NULL THEN 'new'
                WHEN previous_attempt_number != attempt_number THEN 'renumbered'
                ELSE 'unchanged' END AS change_kind""",
    )
