"""Queries that derive Gold tables directly from a directory of raw tables, as an initial load would write them."""

from pyspark.sql import DataFrame, SparkSession

from learnlake.gold import facts, mastery
from learnlake.gold.dimensions import with_current_learner, with_profile_as_of_event
from learnlake.plans.derived import DerivedTables
from learnlake.runtime.concurrency import run_concurrently
from learnlake.runtime.scratch import materialize
from learnlake.settings import Settings
from learnlake.tables import bronze, gold, silver
from learnlake.vocabulary import EVENT_SOURCES

_STATE_METADATA_COLUMNS = ("concept_state_key", "state_calculation_version")


def dim_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 learner dimension, with a validity period and surrogate key per profile version."""
    return DerivedTables(spark, data_dir).plan(gold.DIM_LEARNER)


def dim_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active taxonomy nodes with surrogate keys and parent references."""
    return DerivedTables(spark, data_dir).plan(gold.DIM_TOPIC)


def dim_reference_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted passages of course material with surrogate keys."""
    return DerivedTables(spark, data_dir).plan(gold.DIM_REFERENCE_SOURCE)


def interaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tutoring event joined to the learner's current dimension row."""
    return DerivedTables(spark, data_dir).plan(gold.FACT_LEARNING_INTERACTION)


def attempt_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graded attempt joined to its learner and its question's subtopic."""
    return DerivedTables(spark, data_dir).plan(gold.FACT_PRACTICE_ATTEMPT)


def session_facts(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each session's time range, tutoring event count and practice results. No topic join is needed."""
    tables = DerivedTables(spark, data_dir, settings)
    interactions, attempts = run_concurrently(
        spark,
        lambda: tables.read(gold.FACT_LEARNING_INTERACTION),
        lambda: tables.usable(silver.PRACTICE_ATTEMPTS),
    )
    return facts.session_facts(
        interactions, with_current_learner(attempts, tables.read(gold.DIM_LEARNER))
    )


def sessions_including_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session facts with practice submissions counted as events, so that practice-only sessions are included."""
    return session_facts(spark, data_dir, Settings(event_types=tuple(EVENT_SOURCES)))


def feedback_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-practice, post-practice and check-in ratings in a common schema."""
    return DerivedTables(spark, data_dir).plan(gold.FACT_LEARNING_FEEDBACK)


def validation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validated insight joined to its learner, topic and source."""
    return DerivedTables(spark, data_dir).plan(gold.FACT_AI_INSIGHT_VALIDATION)


def concept_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mastery, difficulty and struggle risk per learner and concept."""
    return (
        DerivedTables(spark, data_dir)
        .plan(gold.FACT_LEARNER_CONCEPT_STATE)
        .drop(*_STATE_METADATA_COLUMNS)
    )


def concept_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state history per learner and concept, with one version for each day with evidence."""
    inputs = DerivedTables(spark, data_dir).inputs(gold.FACT_LEARNER_CONCEPT_STATE)
    return mastery.concept_state_history(*inputs).drop(*_STATE_METADATA_COLUMNS)


def learner_overview_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's daily activity, weak and at-risk topics, reliability and mood."""
    reused_tables = [gold.FACT_LEARNING_INTERACTION, gold.FACT_PRACTICE_ATTEMPT]
    return DerivedTables(spark, data_dir, reuse=reused_tables).plan(
        gold.AGG_LEARNER_OVERVIEW_DAILY
    )


def concept_weakness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each learner's topics by weakness for every active day."""
    return DerivedTables(spark, data_dir).plan(gold.AGG_CONCEPT_WEAKNESS_DAILY)


def learning_progress_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's daily practice results, hint usage, mastery and confusion."""
    return DerivedTables(spark, data_dir).plan(gold.AGG_LEARNING_PROGRESS_DAILY)


def illusion_of_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre-practice confidence with the actual practice score."""
    return DerivedTables(spark, data_dir).plan(gold.AGG_ILLUSION_OF_LEARNING)


def profile_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accepted event to the profile version valid at its event time (a point-in-time join)."""
    tables = DerivedTables(spark, data_dir)

    def load_events() -> DataFrame:
        accepted_events = tables.admitted(bronze.LEARNING_EVENTS)
        return materialize(
            accepted_events.select("event_id", "user_id", "event_time"), "events"
        )

    return with_profile_as_of_event(
        *run_concurrently(spark, load_events, lambda: tables.read(gold.DIM_LEARNER))
    )
