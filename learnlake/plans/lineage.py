"""The transformation function and source tables for every Silver and Gold table.

Sources in the upstream layer are filtered by that layer's quality gate. Sources in the same layer are
read unfiltered.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from learnlake.gold import aggregates, dimensions, facts, mastery
from learnlake.ml.features import difficulty_features
from learnlake.runtime.concurrency import map_concurrently
from learnlake.settings import Settings
from learnlake.silver import activity, catalog, evidence, feedback, insights, taxonomy
from learnlake.tables import Table, TableReader, bronze, gold, silver

Lineage = dict[Table, tuple[Callable[..., DataFrame], list[Table]]]


def derive_table(
    table: Table, reader: TableReader, settings: Settings, **options
) -> DataFrame:
    """Compute a table from its sources in ``reader``, passing ``options`` to its transformation."""
    transform, _ = _build_lineage(reader, settings)[table]
    return transform(*read_inputs(table, reader, settings), **options)


def read_inputs(
    table: Table, reader: TableReader, settings: Settings
) -> list[DataFrame]:
    """Read the inputs of a table's transformation concurrently."""

    def read_source(source: Table) -> DataFrame:
        return (
            reader.read(source)
            if source.layer == table.layer
            else reader.usable(source)
        )

    return map_concurrently(
        reader.spark, read_source, get_source_tables(table, reader, settings)
    )


def get_source_tables(
    table: Table, reader: TableReader, settings: Settings
) -> list[Table]:
    _, sources = _build_lineage(reader, settings)[table]
    return sources


def _build_lineage(reader: TableReader, settings: Settings) -> Lineage:
    return _build_silver_lineage(settings) | _build_gold_lineage(reader)


def _build_silver_lineage(settings: Settings) -> Lineage:
    feedback_lineage = {
        table: (
            partial(feedback.stage_forms, stage=stage, late_limit=settings.late_limit),
            [bronze.LEARNING_FEEDBACK],
        )
        for stage, table in feedback.TABLE_BY_STAGE.items()
    }
    return {
        silver.LEARNER_PROFILES: (catalog.clean_profiles, [bronze.LEARNER_PROFILES]),
        silver.QUESTION_BANK: (catalog.clean_questions, [bronze.QUESTION_BANK]),
        silver.REFERENCE_MATERIALS: (
            catalog.clean_references,
            [bronze.REFERENCE_MATERIALS],
        ),
        silver.LEARNING_EVENTS: (
            partial(activity.clean_events, event_types=settings.event_types),
            [bronze.LEARNING_EVENTS],
        ),
        silver.PRACTICE_ATTEMPTS: (
            activity.grade_attempts,
            [bronze.LEARNING_EVENTS, silver.QUESTION_BANK],
        ),
        **feedback_lineage,
        silver.LEARNER_CHECK_IN_TOPICS: (
            partial(feedback.check_in_topics, late_limit=settings.late_limit),
            [bronze.LEARNING_FEEDBACK],
        ),
        silver.AI_EXTRACTED_INSIGHTS: (
            insights.extract_insights,
            [bronze.LEARNING_EVENTS],
        ),
        silver.VALIDATED_LEARNING_INSIGHTS: (
            insights.validate_insights,
            [silver.AI_EXTRACTED_INSIGHTS, silver.REFERENCE_MATERIALS],
        ),
        silver.CONTENT_TAXONOMY: (
            taxonomy.content_taxonomy,
            [
                silver.QUESTION_BANK,
                silver.REFERENCE_MATERIALS,
                silver.AI_EXTRACTED_INSIGHTS,
                silver.VALIDATED_LEARNING_INSIGHTS,
            ],
        ),
        silver.LEARNER_CONCEPT_EVIDENCE: (
            partial(evidence.evidence_ledger, processing_time=settings.processing_time),
            [
                silver.PRACTICE_ATTEMPTS,
                silver.QUESTION_BANK,
                silver.AI_EXTRACTED_INSIGHTS,
                silver.VALIDATED_LEARNING_INSIGHTS,
                silver.PRE_PRACTICE_FEEDBACK,
                silver.POST_PRACTICE_FEEDBACK,
                silver.LEARNER_CHECK_IN_TOPICS,
                silver.CONTENT_TAXONOMY,
            ],
        ),
    }


def _build_gold_lineage(reader: TableReader) -> Lineage:
    daily_aggregate_sources = [
        gold.FACT_PRACTICE_ATTEMPT,
        gold.FACT_LEARNING_FEEDBACK,
        gold.FACT_LEARNER_CONCEPT_STATE,
    ]
    return {
        gold.DIM_LEARNER: (dimensions.learner_dimension, [silver.LEARNER_PROFILES]),
        gold.DIM_TOPIC: (dimensions.topic_dimension, [silver.CONTENT_TAXONOMY]),
        gold.DIM_CONTENT_TYPE: (
            partial(dimensions.content_type_dimension, reader.spark),
            [],
        ),
        gold.DIM_REFERENCE_SOURCE: (
            dimensions.reference_dimension,
            [silver.REFERENCE_MATERIALS],
        ),
        gold.FACT_LEARNING_INTERACTION: (
            facts.interaction_facts,
            [silver.LEARNING_EVENTS, gold.DIM_LEARNER],
        ),
        gold.FACT_PRACTICE_ATTEMPT: (
            facts.attempt_facts,
            [
                silver.PRACTICE_ATTEMPTS,
                silver.QUESTION_BANK,
                gold.DIM_LEARNER,
                gold.DIM_TOPIC,
            ],
        ),
        gold.FACT_LEARNING_SESSION: (
            facts.session_facts,
            [gold.FACT_LEARNING_INTERACTION, gold.FACT_PRACTICE_ATTEMPT],
        ),
        gold.FACT_LEARNING_FEEDBACK: (
            facts.feedback_facts,
            [
                silver.PRE_PRACTICE_FEEDBACK,
                silver.POST_PRACTICE_FEEDBACK,
                silver.LEARNER_CHECK_IN,
                silver.LEARNER_CHECK_IN_TOPICS,
                gold.DIM_LEARNER,
                gold.DIM_TOPIC,
            ],
        ),
        gold.FACT_AI_INSIGHT_VALIDATION: (
            facts.validation_facts,
            [
                silver.VALIDATED_LEARNING_INSIGHTS,
                silver.AI_EXTRACTED_INSIGHTS,
                gold.DIM_LEARNER,
                gold.DIM_TOPIC,
                gold.DIM_REFERENCE_SOURCE,
            ],
        ),
        gold.FACT_LEARNER_CONCEPT_STATE: (
            mastery.concept_state,
            [silver.LEARNER_CONCEPT_EVIDENCE, gold.DIM_LEARNER, gold.DIM_TOPIC],
        ),
        gold.AGG_LEARNER_OVERVIEW_DAILY: (
            aggregates.learner_overview_daily,
            list(gold.FACTS),
        ),
        gold.AGG_CONCEPT_WEAKNESS_DAILY: (
            aggregates.concept_weakness_daily,
            daily_aggregate_sources,
        ),
        gold.AGG_LEARNING_PROGRESS_DAILY: (
            aggregates.learning_progress_daily,
            daily_aggregate_sources,
        ),
        gold.AGG_ILLUSION_OF_LEARNING: (
            aggregates.illusion_of_learning,
            [gold.FACT_PRACTICE_ATTEMPT, gold.FACT_LEARNING_FEEDBACK],
        ),
        gold.ML_FEATURES: (
            difficulty_features,
            [
                gold.FACT_PRACTICE_ATTEMPT,
                gold.FACT_LEARNING_FEEDBACK,
                gold.FACT_AI_INSIGHT_VALIDATION,
                gold.FACT_LEARNER_CONCEPT_STATE,
                gold.AGG_ILLUSION_OF_LEARNING,
            ],
        ),
    }
