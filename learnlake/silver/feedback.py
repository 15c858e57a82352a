"""Learner self-reported feedback, excluding late arrivals. Ratings are never clamped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from learnlake.functions.times import minutes_between, seconds_between
from learnlake.settings import LATE_ARRIVAL_THRESHOLD
from learnlake.tables import silver
from learnlake.vocabulary import AFTER_PRACTICE, BEFORE_PRACTICE, CHECK_IN

TABLE_BY_STAGE = {
    BEFORE_PRACTICE: silver.PRE_PRACTICE_FEEDBACK,
    AFTER_PRACTICE: silver.POST_PRACTICE_FEEDBACK,
    CHECK_IN: silver.LEARNER_CHECK_IN,
}

FREE_TEXT_COLUMNS = ("free_text_before", "free_text_after", "free_text")

# The stages store the same three ratings under different column names.
_COMMON_RATING_NAMES = {
    "confidence_before_score": "confidence_score",
    "confidence_after_score": "confidence_score",
    "topic_confidence_score": "confidence_score",
    "perceived_understanding_before_score": "perceived_understanding_score",
    "perceived_understanding_after_score": "perceived_understanding_score",
    "expected_difficulty_score": "perceived_difficulty_score",
}


def stage_forms(
    feedback: DataFrame, stage: str, late_limit: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Return the on-time feedback for one stage, conformed to that stage's table schema."""
    forms = _filter_on_time_feedback(feedback, stage, late_limit).select(
        "*", "payload.*"
    )
    trimmed_columns = {column: trim(column) for column in FREE_TEXT_COLUMNS}
    delay = minutes_between("feedback_time", "ingestion_time")
    return TABLE_BY_STAGE[stage].conform(
        forms.withColumns({**trimmed_columns, "delay_minutes": delay})
    )


def check_in_topics(
    feedback: DataFrame, late_limit: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Explode on-time check-ins into one row per rated topic, keeping the first rating of a duplicate topic."""
    first_ratings = """filter(
        payload.topics_feedback,
        (rating, index) -> array_position(payload.topics_feedback.topic_id, rating.topic_id) = index + 1)"""
    ratings = _filter_on_time_feedback(feedback, CHECK_IN, late_limit).selectExpr(
        "*", f"inline({first_ratings})"
    )
    return silver.LEARNER_CHECK_IN_TOPICS.conform(
        ratings.withColumnRenamed("confidence_score", "topic_confidence_score")
    )


def with_common_rating_names(ratings: DataFrame) -> DataFrame:
    """Standardize the confidence, understanding and difficulty column names across stages."""
    return ratings.withColumnsRenamed(_COMMON_RATING_NAMES)


def _filter_on_time_feedback(
    feedback: DataFrame, stage: str, late_limit: timedelta
) -> DataFrame:
    is_on_time = seconds_between("feedback_time", "ingestion_time") <= int(
        late_limit.total_seconds()
    )
    return feedback.filter(f"feedback_stage = '{stage}'").filter(is_on_time)
