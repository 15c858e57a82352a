"""Daily learner aggregates and the gap between confidence and performance.

Each daily table unions its input facts and aggregates once, instead of joining one aggregate per
fact table. Days without activity produce no row. Concept state is assigned to the date of its latest evidence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    row_number,
    when,
)

from learnlake.functions.scores import Ratio, mean_score, weighted_mean
from learnlake.gold.mastery import AT_RISK_THRESHOLD, WEAK_MASTERY_THRESHOLD
from learnlake.operators.dedupe import get_first_per_key
from learnlake.operators.frames import alias_columns, union_all
from learnlake.tables import gold
from learnlake.vocabulary import AFTER_PRACTICE, BEFORE_PRACTICE, CHECK_IN

# Weight of each metric in a topic's weakness score.
WEAKNESS_WEIGHTS = {
    "failure_rate": 0.4,
    "difficulty_score": 0.3,
    "1 - avg_score": 0.2,
    "1 - avg_confidence_score": 0.1,
}

# Round to this many decimal places before ranking, so floating-point error does not break ties.
RANKING_DECIMALS = 9

# Flag an illusion of learning when confidence exceeds the practice score by at least this much.
ILLUSION_GAP_THRESHOLD = 0.3


def learner_overview_daily(
    interactions: DataFrame,
    attempts: DataFrame,
    sessions: DataFrame,
    feedback: DataFrame,
    validations: DataFrame,
    concept_state: DataFrame,
) -> DataFrame:
    """Aggregate activity, weak and at-risk topics, reliability and mood per learner and day. Skip attempt-only days."""
    activity = union_all(
        [
            _select_measures_with_date(interactions, "event_date", "true AS is_event"),
            _select_measures_with_date(
                attempts, "attempt_time", "true AS is_attempt", "topic_key"
            ),
            _select_measures_with_date(
                sessions, "session_start_time", "true AS is_session"
            ),
            _select_measures_with_date(
                feedback,
                "feedback_time",
                "motivation_score",
                "stress_score",
                f"if(feedback_stage = '{CHECK_IN}', perceived_understanding_score, NULL) AS understanding",
            ),
            _select_measures_with_date(
                validations, "validation_time", "reliability_score"
            ),
            _select_current_state_with_date(
                concept_state,
                "mastery_score",
                "struggle_risk_score",
                "repeated_mistake_count",
            ),
        ]
    )
    daily_metrics = activity.groupBy("user_key", "date").agg(
        *alias_columns(
            has_more_than_attempts="count(is_attempt) < count(*)",
            total_sessions="count(is_session)",
            total_learning_events="count(is_event)",
            topics_practiced="count(DISTINCT topic_key)",
            weak_topics_count=f"count_if(mastery_score < {WEAK_MASTERY_THRESHOLD})",
            at_risk_topics_count=f"count_if(struggle_risk_score >= {AT_RISK_THRESHOLD})",
            repeated_mistakes_count="coalesce(sum(repeated_mistake_count), 0)",
            avg_mastery_score=mean_score("mastery_score"),
            avg_reliability_score=mean_score("reliability_score"),
            avg_motivation_score="avg(motivation_score)",
            avg_stress_score="avg(stress_score)",
            avg_self_reported_understanding="avg(understanding)",
        )
    )
    return gold.AGG_LEARNER_OVERVIEW_DAILY.conform(
        daily_metrics.filter("has_more_than_attempts")
    )


def concept_weakness_daily(
    attempts: DataFrame, feedback: DataFrame, concept_state: DataFrame
) -> DataFrame:
    """Rank topics per learner and day, weakest first. The rank is null if all weakness metrics are null.

    Ranking runs after aggregation, so each window partition has at most one row per topic regardless of activity.
    """
    measures = union_all(
        [
            _select_measures_with_date(
                attempts,
                "attempt_time",
                "topic_key",
                "int(is_correct <=> false) AS failed",
                "score",
                "hints_used",
            ),
            _select_measures_with_date(
                feedback,
                "feedback_time",
                "topic_key",
                "confidence_score AS rated_confidence",
            ),
            _select_current_state_with_date(
                concept_state,
                "topic_key",
                "confidence_score",
                "difficulty_score",
                "repeated_mistake_count",
            ),
        ]
    )
    topic_metrics = (
        measures.filter("topic_key IS NOT NULL")
        .groupBy("user_key", "topic_key", "date")
        .agg(
            *alias_columns(
                failure_rate="avg(failed)",
                avg_score="avg(score)",
                avg_hints_used="avg(hints_used)",
                repeated_mistake_count="coalesce(max(repeated_mistake_count), 0)",
                avg_confidence_score="coalesce(avg(rated_confidence) / 10, max(confidence_score))",
                difficulty_score="max(difficulty_score)",
            )
        )
    )
    weakness_score = weighted_mean(
        [(expr(metric), weight) for metric, weight in WEAKNESS_WEIGHTS.items()]
    )
    rank_window = Window.partitionBy("user_key", "date").orderBy(
        desc_nulls_last("weakness"), "topic_key"
    )
    ranked = topic_metrics.withColumn(
        "weakness", F.round(weakness_score, RANKING_DECIMALS)
    ).withColumn(
        "weakness_rank", when(isnotnull("weakness"), row_number().over(rank_window))
    )
    return gold.AGG_CONCEPT_WEAKNESS_DAILY.conform(ranked)


def learning_progress_daily(
    attempts: DataFrame, feedback: DataFrame, concept_state: DataFrame
) -> DataFrame:
    """Aggregate practice results, hint usage, mastery and self-reported confusion per learner and day."""
    activity = union_all(
        [
            _select_measures_with_date(
                attempts,
                "attempt_time",
                "true AS is_attempt",
                "is_correct",
                "score",
                "hints_used",
            ),
            _select_measures_with_date(
                feedback.filter("still_confused IS NOT NULL"),
                "feedback_time",
                "still_confused",
            ),
            _select_current_state_with_date(concept_state, "mastery_score"),
        ]
    )
    daily_metrics = activity.groupBy("user_key", "date").agg(
        *alias_columns(
            avg_mastery_score=mean_score("mastery_score"),
            avg_practice_score="avg(score)",
            total_attempts="count(is_attempt)",
            successful_attempts="count_if(is_correct)",
            hint_usage_rate="try_divide(count_if(hints_used > 0), count(is_attempt))",
            still_confused_rate="avg(int(still_confused))",
        )
    )
    return gold.AGG_LEARNING_PROGRESS_DAILY.conform(daily_metrics)


def illusion_of_learning(attempts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute pre-practice confidence minus the practice score for each learner, topic and session.

    Only practices rated both before and after are included. Multiple feedback forms are aggregated to the worst
    case (maximum confidence before, minimum after) instead of being joined pairwise.
    If a session has several practices, the one with the largest gap is kept.
    """
    practice_keys = ["user_key", "session_id", "practice_id"]
    practice_results = (
        attempts.filter("topic_key IS NOT NULL")
        .groupBy(*practice_keys, "topic_key")
        .agg(
            *alias_columns(
                practice_score="avg(score)",
                correct="sum(int(score))",
                answers="count(score)",
            )
        )
    )
    ratings = (
        feedback.groupBy(*practice_keys)
        .agg(
            *alias_columns(
                confidence_before=f"max(confidence_score) FILTER (WHERE feedback_stage = '{BEFORE_PRACTICE}')",
                confidence_after=f"min(confidence_score) FILTER (WHERE feedback_stage = '{AFTER_PRACTICE}')",
            )
        )
        .filter("confidence_before IS NOT NULL AND confidence_after IS NOT NULL")
    )
    gap = Ratio("confidence_before * answers - 10 * correct", "10 * answers")
    max_gap_practices = get_first_per_key(
        practice_results.join(ratings, practice_keys).withColumn("gap", gap.value()),
        gold.TOPIC_SESSION_KEY,
        [desc("gap"), desc("confidence_before"), "confidence_after"],
    )
    scored = max_gap_practices.withColumn(
        "illusion_gap_score", gap.rounded()
    ).selectExpr(
        "*",
        "confidence_before - confidence_after AS confidence_drop",
        f"illusion_gap_score >= {ILLUSION_GAP_THRESHOLD} AS illusion_flag",
    )
    return gold.AGG_ILLUSION_OF_LEARNING.conform(scored)


def _select_measures_with_date(
    facts: DataFrame, time_col: str, *measures: str
) -> DataFrame:
    return facts.selectExpr("user_key", f"to_date({time_col}) AS date", *measures)


def _select_current_state_with_date(
    concept_state: DataFrame, *measures: str
) -> DataFrame:
    return _select_measures_with_date(
        concept_state.filter("is_current"), "valid_from", *measures
    )
