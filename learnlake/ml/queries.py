"""Build features and models directly from a directory of raw tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.gold.mastery import concept_state_history
from learnlake.ml import features
from learnlake.ml.registry import format_version_name
from learnlake.operators.frames import alias_columns
from learnlake.plans.derived import FEATURE_HISTORIES, DerivedTables
from learnlake.runtime.concurrency import run_concurrently
from learnlake.runtime.scratch import materialize, new_scratch_folder
from learnlake.tables import gold

# Default backtest cutoff. Events before this timestamp are treated as historical data.
BACKTEST_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def trailing_week_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the learner's attempts on the topic over the preceding seven days, per learner, topic and session."""
    tables = DerivedTables(spark, data_dir, reuse=FEATURE_HISTORIES)
    return features.build_recent_practice_features(
        tables.read(gold.FACT_PRACTICE_ATTEMPT)
    )


def prior_feedback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prior self-ratings per learner, topic and session, excluding that session's post-practice feedback."""
    tables = DerivedTables(spark, data_dir, reuse=FEATURE_HISTORIES)
    return features.build_self_rating_features(
        *tables.read_all(gold.FACT_PRACTICE_ATTEMPT, gold.FACT_LEARNING_FEEDBACK)
    )


def prior_concept_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mastery, difficulty and repeated mistakes before the first attempt, per learner, topic and session."""
    tables = DerivedTables(spark, data_dir)
    attempts, state_inputs = run_concurrently(
        spark,
        lambda: tables.read(gold.FACT_PRACTICE_ATTEMPT),
        lambda: tables.inputs(gold.FACT_LEARNER_CONCEPT_STATE),
    )
    return features.get_prior_concept_state(
        attempts, concept_state_history(*state_inputs)
    )


def difficulty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the struggle model's 15 point-in-time features per learner, topic and session."""
    return DerivedTables(spark, data_dir, reuse=FEATURE_HISTORIES).plan(
        gold.ML_FEATURES
    )
