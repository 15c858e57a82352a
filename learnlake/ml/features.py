"""Point-in-time features per learner and topic, as of just before the first attempt on that topic in a session.

Data at or after the prediction time is excluded to prevent target leakage.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_micros

from learnlake.functions.scores import SCORE_SCALE, to_scaled_score
from learnlake.operators.frames import alias_columns
from learnlake.operators.point_in_time import (
    HistorySpec,
    as_of_join,
    compute_point_in_time_totals,
)
from learnlake.runtime.scratch import materialize
from learnlake.tables import gold
from learnlake.vocabulary import AFTER_PRACTICE, BEFORE_PRACTICE

FEATURES = tuple(gold.ML_FEATURES.columns_except(*gold.TOPIC_SESSION_KEY))

LOOKBACK_WINDOW = timedelta(days=7)

_LEARNER_TOPIC_KEY = ("user_key", "topic_key")

_RECENT_PRACTICE_FEATURES = {
    "avg_score_last_7_days": "try_divide(correct_answers, scored_answers)",
    "failure_rate_last_7_days": "try_divide(failures, graded_answers)",
    "hints_used_last_7_days": "hints",
    "avg_attempt_duration": "try_divide(seconds_spent, timed_answers)",
}

# The current session's post-practice feedback would leak its outcome, so it is subtracted from the learner's totals.
_SELF_RATING_FEATURES = {
    "confidence_before_avg": "try_divide(confidence_before, rated_before)",
    "confidence_after_avg": "try_divide(confidence_after - own_confidence_after, rated_after - own_rated_after)",
    "still_confused_rate": "try_divide(confused - own_confused, asked_if_confused - own_asked_if_confused)",
}

_TOPIC_FEATURES = {
    "illusion_gap_score": f"try_divide(gap_units, gaps * {SCORE_SCALE})",
    "extraction_confidence_avg": f"try_divide(extraction_units, extractions * {SCORE_SCALE})",
    "reliability_score_avg": f"try_divide(reliability_units, validations * {SCORE_SCALE})",
}

# Placeholder columns in the model's input schema that are not populated yet.
RESERVED_FEATURES = (
    "overall_motivation_avg",
    "overall_stress_avg",
    "topic_self_reported_understanding_avg",
)


def get_prediction_times(attempts: DataFrame) -> DataFrame:
    """Return the first attempt time per learner, topic and session, materialized because every timeline reuses it."""
    sessions = attempts.filter("topic_key IS NOT NULL").groupBy(*gold.TOPIC_SESSION_KEY)
    return materialize(
        sessions.agg(*alias_columns(prediction_time="min(attempt_time)")),
        "prediction_times",
    )


def build_recent_practice_features(attempts: DataFrame) -> DataFrame:
    """Aggregate the learner's attempts on the topic over a seven-day lookback window with an inclusive lower bound."""
    spine = get_prediction_times(attempts)
    totals = compute_point_in_time_totals(
        spine, "prediction_time", [_build_attempt_history(attempts)]
    )
    return totals.select(
        *spine.columns, "history_attempts", *alias_columns(**_RECENT_PRACTICE_FEATURES)
    )


def build_self_rating_features(attempts: DataFrame, feedback: DataFrame) -> DataFrame:
    """Aggregate pre-practice confidence from the current session and post-practice feedback from other sessions."""
    spine = get_prediction_times(attempts)
    totals = compute_point_in_time_totals(
        spine, "prediction_time", _build_self_rating_histories(feedback)
    )
    return totals.select(
        *spine.columns,
        *alias_columns(earlier_forms="forms - own_forms", **_SELF_RATING_FEATURES),
    )


def get_prior_concept_state(attempts: DataFrame, state_history: DataFrame) -> DataFrame:
    """Return the latest concept state strictly before the first attempt, regardless of age, or nulls if none exists."""
    value_columns = [
        "state_version",
        "valid_from",
        "mastery_score",
        "difficulty_score",
        "repeated_mistake_count",
    ]
    versions = materialize(
        state_history.select(*_LEARNER_TOPIC_KEY, *value_columns, "valid_to"),
        "state_versions",
    )
    prior_state = as_of_join(
        get_prediction_times(attempts),
        versions,
        _LEARNER_TOPIC_KEY,
        "prediction_time",
        value_columns,
    )
    renamed = prior_state.withColumnsRenamed(
        {
            name: f"historical_{name}"
            for name in value_columns
            if name.endswith("_score")
        }
    )
    return renamed.fillna({"repeated_mistake_count": 0})


def difficulty_features(
    attempts: DataFrame,
    feedback: DataFrame,
    validations: DataFrame,
    state: DataFrame,
    illusion_gaps: DataFrame,
) -> DataFrame:
    """Compute the model's 15 features per learner, topic and session in a single pass over all histories."""
    sessions = get_prediction_times(attempts)
    return _build_point_in_time_features(
        sessions,
        attempts,
        feedback,
        validations,
        state,
        _build_illusion_gap_history(illusion_gaps, sessions),
    )


def get_forecast_time(attempts: DataFrame) -> Column:
    """Return the first midnight after the latest attempt as a literal column."""
    next_day = "unix_micros(timestamp(date_add(to_date(max(attempt_time)), 1)))"
    return timestamp_micros(
        lit(attempts.selectExpr(next_day).first()[0]).cast("bigint")
    )


def build_next_session_features(
    prediction_time: Column,
    attempts: DataFrame,
    feedback: DataFrame,
    validations: DataFrame,
    state: DataFrame,
    illusion_gaps: DataFrame,
) -> DataFrame:
    """Build features per learner and practised topic for a hypothetical session starting at ``prediction_time``.

    The session has a null id and no feedback of its own.
    """
    sessions = get_prediction_times(attempts)
    learner_topics = sessions.select(*_LEARNER_TOPIC_KEY).distinct()
    spine = materialize(
        learner_topics.select(
            "*",
            *alias_columns(session_id="string(NULL)", prediction_time=prediction_time),
        ),
        "anchors",
    )
    return _build_point_in_time_features(
        spine,
        attempts,
        feedback,
        validations,
        state,
        _build_illusion_gap_history(illusion_gaps, sessions),
    )


def _build_point_in_time_features(
    spine: DataFrame,
    attempts: DataFrame,
    feedback: DataFrame,
    validations: DataFrame,
    state: DataFrame,
    gap_history: HistorySpec,
) -> DataFrame:
    histories = [
        _build_attempt_history(attempts),
        *_build_self_rating_histories(feedback),
        _build_validation_history(validations),
        gap_history,
    ]
    totals = compute_point_in_time_totals(
        spine, "prediction_time", [*histories, _build_repeated_mistake_history(state)]
    )
    features = alias_columns(
        **_RECENT_PRACTICE_FEATURES,
        **_SELF_RATING_FEATURES,
        **_TOPIC_FEATURES,
        **dict.fromkeys(RESERVED_FEATURES, "NULL"),
        repeated_mistake_count="mistakes",
        topic_confidence_avg=_SELF_RATING_FEATURES["confidence_before_avg"],
    )
    return gold.ML_FEATURES.conform(totals.select(*gold.TOPIC_SESSION_KEY, *features))


def _build_attempt_history(attempts: DataFrame) -> HistorySpec:
    totals = {
        "history_attempts": "1",
        "correct_answers": "int(score)",
        "scored_answers": _not_null_indicator("score"),
        "failures": "int(NOT is_correct)",
        "graded_answers": _not_null_indicator("is_correct"),
        "hints": "hints_used",
        "seconds_spent": "attempt_duration_seconds",
        "timed_answers": _not_null_indicator("attempt_duration_seconds"),
    }
    return HistorySpec(
        attempts, _LEARNER_TOPIC_KEY, "attempt_time", totals, within=LOOKBACK_WINDOW
    )


def _build_self_rating_histories(feedback: DataFrame) -> list[HistorySpec]:
    before_feedback = feedback.filter(f"feedback_stage = '{BEFORE_PRACTICE}'")
    after_feedback = feedback.filter(f"feedback_stage = '{AFTER_PRACTICE}'")
    before_totals = {
        "confidence_before": "confidence_score",
        "rated_before": _not_null_indicator("confidence_score"),
    }
    after_totals = {
        "forms": "1",
        "confidence_after": "confidence_score",
        "rated_after": _not_null_indicator("confidence_score"),
        "confused": "int(still_confused)",
        "asked_if_confused": _not_null_indicator("still_confused"),
    }
    session_after_totals = {
        f"own_{name}": expression for name, expression in after_totals.items()
    }
    return [
        HistorySpec(
            before_feedback, ("user_key", "session_id"), "feedback_time", before_totals
        ),
        HistorySpec(after_feedback, ("user_key",), "feedback_time", after_totals),
        HistorySpec(
            after_feedback,
            ("user_key", "session_id"),
            "feedback_time",
            session_after_totals,
        ),
    ]


def _build_validation_history(validations: DataFrame) -> HistorySpec:
    totals = {
        "extraction_units": to_scaled_score("extraction_confidence"),
        "extractions": _not_null_indicator("extraction_confidence"),
        "reliability_units": to_scaled_score("reliability_score"),
        "validations": _not_null_indicator("reliability_score"),
    }
    return HistorySpec(validations, _LEARNER_TOPIC_KEY, "validation_time", totals)


def _build_repeated_mistake_history(state: DataFrame) -> HistorySpec:
    """Build the repeated mistake history from current state rows.

    There is one current row per learner and topic, so its count is the running total from ``valid_from`` onward. Zero
    counts do not affect the total and are filtered out.
    """
    states_with_mistakes = state.filter("is_current AND repeated_mistake_count != 0")
    return HistorySpec(
        states_with_mistakes,
        _LEARNER_TOPIC_KEY,
        "valid_from",
        {"mistakes": "repeated_mistake_count"},
    )


def _build_illusion_gap_history(
    illusion_gaps: DataFrame, sessions: DataFrame
) -> HistorySpec:
    """Timestamp each gap with its session's prediction time, which excludes it from that session's own features."""
    totals = {
        "gap_units": to_scaled_score("illusion_gap_score"),
        "gaps": _not_null_indicator("illusion_gap_score"),
    }
    return HistorySpec(
        illusion_gaps.join(sessions, list(gold.TOPIC_SESSION_KEY)),
        _LEARNER_TOPIC_KEY,
        "prediction_time",
        totals,
    )


def _not_null_indicator(column: str) -> str:
    return f"int({column} IS NOT NULL)"
