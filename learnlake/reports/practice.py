"""Question-level reports on graded attempts, for teachers and question authors."""

from pyspark.sql import DataFrame

from learnlake.operators.frames import alias_columns
from learnlake.tables import silver
from learnlake.vocabulary import OPTION_LETTERS


def repeated_mistakes(attempts: DataFrame) -> DataFrame:
    """Return the questions each learner got wrong more than once, and whether the latest attempt was correct."""
    attempt_stats = attempts.groupBy("user_id", "question_id").agg(
        *alias_columns(
            attempt_count="count(*)",
            mistake_count="count_if(NOT is_correct)",
            first_mistake_time="min(attempt_time) FILTER (WHERE NOT is_correct)",
            last_mistake_time="max(attempt_time) FILTER (WHERE NOT is_correct)",
            is_overcome="max_by(is_correct, attempt_number)",
        )
    )
    return attempt_stats.filter("mistake_count > 1")


def question_performance(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute first-attempt metrics for each attempted question version, alongside its declared difficulty.

    The answer key is flagged as suspect when a wrong option is selected more often than the correct one.
    """
    question_key = list(silver.QUESTION_BANK.key)
    option_counts = {
        f"picked_{letter}": f"count_if(selected_option_letter = '{letter}')"
        for letter in OPTION_LETTERS
    }
    metric_columns = alias_columns(
        first_attempts="count(*)",
        correct="count_if(is_correct)",
        avg_hints_used="avg(hints_used)",
    )
    first_attempt_stats = (
        attempts.filter("attempt_number = 1")
        .groupBy(*question_key)
        .agg(*metric_columns, *alias_columns(**option_counts))
    )
    distractors_sql = ", ".join(
        f"if(correct_option_letter != '{letter}' AND picked_{letter} > 0,"
        f" struct(-picked_{letter} AS rank, '{letter}' AS letter, picked_{letter} AS picks), NULL)"
        for letter in OPTION_LETTERS
    )
    return (
        first_attempt_stats.join(questions, question_key)
        .selectExpr("*", f"least({distractors_sql}) AS distractor")
        .selectExpr(
            *question_key,
            "difficulty_level",
            "first_attempts",
            "correct / first_attempts AS success_rate",
            "avg_hints_used",
            "distractor.letter AS top_wrong_option",
            "coalesce(distractor.picks > correct, false) AS is_key_suspect",
        )
    )
