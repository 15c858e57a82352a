"""Mastery scores per learner and concept, computed from all available evidence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, lead, lit, row_number, to_date

from learnlake.functions.identifiers import hash_id
from learnlake.functions.scores import SCORE_SCALE, Ratio, weighted_ratio
from learnlake.gold.dimensions import with_current_learner
from learnlake.operators.abbreviations import IdEncoder
from learnlake.operators.frames import alias_columns
from learnlake.silver.evidence import PRACTICE
from learnlake.tables import gold

CALCULATION_VERSION = "prototype_weighted_v1"

# A concept is weak if mastery is below its threshold, and at risk if struggle risk is at or above its threshold.
WEAK_MASTERY_THRESHOLD = 0.6
AT_RISK_THRESHOLD = 0.6

# Evidence measures as integers: practice scores are 0 or 1 and ratings range from 1 to 10.
_MEASURES = {
    "practice": "CAST(score AS int)",
    "understanding": "perceived_understanding_score",
    "confidence": "confidence_score",
    "difficulty": "perceived_difficulty_score",
    "confusion": "CAST(still_confused AS int)",
}
_AGGREGATIONS = {
    **{f"{name}_sum": f"sum({expr})" for name, expr in _MEASURES.items()},
    **{f"{name}_count": f"count({expr})" for name, expr in _MEASURES.items()},
    "mistakes": "count_if(NOT is_correct)",
    "evidence_count": "count(*)",
}

_PRACTICE = Ratio("practice_sum", "practice_count")
_UNDERSTANDING = Ratio("understanding_sum", "10 * understanding_count")
_CONFIDENCE = Ratio("confidence_sum", "10 * confidence_count")
_RATED_DIFFICULTY = Ratio("difficulty_sum", "10 * difficulty_count")
_CONFUSION = Ratio("confusion_sum", "confusion_count")

# Score definitions, with weights in tenths. Risk is derived from the rounded mastery and difficulty scores.
MASTERY = weighted_ratio([(_PRACTICE, 5), (_UNDERSTANDING, 3), (_CONFIDENCE, 2)])
DIFFICULTY = weighted_ratio(
    [(_PRACTICE.complement(), 5), (_RATED_DIFFICULTY, 3), (_CONFUSION, 2)]
)
RISK = weighted_ratio(
    [
        (Ratio("difficulty_units", str(SCORE_SCALE)), 6),
        (Ratio("mastery_units", str(SCORE_SCALE)).complement(), 4),
    ]
)

_LEARNER_CONCEPT_KEY = ("user_id", "taxonomy_id")


def concept_state(
    evidence: DataFrame, learners: DataFrame, topics: DataFrame
) -> DataFrame:
    """Compute mastery, difficulty and struggle risk per learner and concept, valid from the latest evidence time.

    Evidence is aggregated once, on encoded ids, so only the much smaller result is shuffled for the dimension joins.
    """
    totals = _aggregate_evidence(evidence, topics)
    return _score_concept_states(
        totals.selectExpr("*", "1 AS state_version", "NULL AS valid_to"),
        learners,
        topics,
    )


def concept_state_history(
    evidence: DataFrame, learners: DataFrame, topics: DataFrame
) -> DataFrame:
    """Build a cumulative state version for each day with evidence. The latest version is the current state.

    Evidence is pre-aggregated by day, so a window partition holds one row per day regardless of evidence volume.
    """
    daily_window = Window.partitionBy(*_LEARNER_CONCEPT_KEY).orderBy("day")
    cumulative_window = daily_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    versions = _aggregate_evidence(
        evidence, topics, to_date("evidence_time").alias("day")
    ).withColumns(
        {
            **{
                column: F.sum(column).over(cumulative_window)
                for column in _AGGREGATIONS
            },
            "last_practice_score": last("last_practice_score", ignorenulls=True).over(
                cumulative_window
            ),
            "state_version": row_number().over(daily_window),
            "valid_to": lead("last_evidence_time").over(daily_window),
        }
    )
    return _score_concept_states(versions, learners, topics)


def _build_taxonomy_id_encoder(topics: DataFrame) -> IdEncoder:
    return IdEncoder(topics, "taxonomy_id", "topic_key")


def _aggregate_evidence(
    evidence: DataFrame, topics: DataFrame, *extra_group_keys: Column
) -> DataFrame:
    last_score = f"max_by(score, struct(evidence_time, evidence_id)) FILTER (WHERE evidence_type = '{PRACTICE.name}')"
    agg_exprs = alias_columns(
        **_AGGREGATIONS,
        last_practice_score=last_score,
        last_evidence_time="max(evidence_time)",
    )
    return (
        _build_taxonomy_id_encoder(topics)
        .shorten(evidence)
        .groupBy(*_LEARNER_CONCEPT_KEY, *extra_group_keys)
        .agg(*agg_exprs)
    )


def _score_concept_states(
    versions: DataFrame, learners: DataFrame, topics: DataFrame
) -> DataFrame:
    with_learners = _build_taxonomy_id_encoder(topics).expand(
        with_current_learner(versions, learners)
    )
    with_topics = with_learners.join(
        topics.select("taxonomy_id", "topic_key"), "taxonomy_id"
    )
    rounded_scores = {
        "mastery_units": MASTERY.rounded_units(),
        "difficulty_units": DIFFICULTY.rounded_units(),
    }
    state = with_topics.withColumns(rounded_scores).select(
        "*",
        *alias_columns(
            mastery_score=f"mastery_units / {SCORE_SCALE}",
            difficulty_score=f"difficulty_units / {SCORE_SCALE}",
            confidence_score=_CONFIDENCE.rounded(),
            struggle_risk_score=RISK.rounded(),
            repeated_mistake_count="greatest(mistakes - 1, 0)",
            concept_state_key=hash_id(*_LEARNER_CONCEPT_KEY, "state_version"),
            state_calculation_version=lit(CALCULATION_VERSION),
            valid_from="last_evidence_time",
            is_current="valid_to IS NULL",
        ),
    )
    return gold.FACT_LEARNER_CONCEPT_STATE.conform(state)
