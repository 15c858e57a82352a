"""Queries that compute silver tables and intermediate results directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from learnlake.plans.derived import DerivedTables
from learnlake.silver import evidence, taxonomy
from learnlake.tables import silver


def learner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned profile versions, with each learner's latest version flagged."""
    return DerivedTables(spark, data_dir).plan(silver.LEARNER_PROFILES)


def question_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all question versions, flattened, with their answer keys."""
    return DerivedTables(spark, data_dir).plan(silver.QUESTION_BANK)


def reference_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned passages of course material with a content hash."""
    return DerivedTables(spark, data_dir).plan(silver.REFERENCE_MATERIALS)


def learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tutoring events with their calendar date and hour."""
    return DerivedTables(spark, data_dir).plan(silver.LEARNING_EVENTS)


def practice_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submitted answer, graded and numbered per learner and question."""
    return (
        DerivedTables(spark, data_dir)
        .plan(silver.PRACTICE_ATTEMPTS)
        .drop("answer_position")
    )


def pre_practice_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time pre-practice self-ratings."""
    return DerivedTables(spark, data_dir).plan(silver.PRE_PRACTICE_FEEDBACK)


def post_practice_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time post-practice self-ratings."""
    return DerivedTables(spark, data_dir).plan(silver.POST_PRACTICE_FEEDBACK)


def check_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time general check-ins on confidence, motivation and stress."""
    return DerivedTables(spark, data_dir).plan(silver.LEARNER_CHECK_IN)


def check_in_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-topic self-ratings from on-time check-ins."""
    return DerivedTables(spark, data_dir).plan(silver.LEARNER_CHECK_IN_TOPICS)


def extracted_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one insight per concept detected in a tutoring event."""
    return DerivedTables(spark, data_dir).plan(silver.AI_EXTRACTED_INSIGHTS)


def validated_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insight's best match in the course material, with its reliability score."""
    validations = DerivedTables(spark, data_dir).plan(
        silver.VALIDATED_LEARNING_INSIGHTS
    )
    return validations.drop("validation_notes", "event_id", "extraction_confidence")


def question_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question bank's domains, topics and subtopics, with spelling variants merged."""
    return taxonomy.question_tree(question_bank(spark, data_dir))


def classified_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each insight as an existing topic, an existing subtopic or a new concept."""
    return taxonomy.classify_concepts(
        *DerivedTables(spark, data_dir).inputs(silver.CONTENT_TAXONOMY)
    )


def content_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question bank's taxonomy, extended with new concepts from tutoring."""
    return DerivedTables(spark, data_dir).plan(silver.CONTENT_TAXONOMY)


def practice_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evidence from graded attempts, mapped to each question's subtopic."""
    inputs = DerivedTables(spark, data_dir).read_all(
        silver.PRACTICE_ATTEMPTS, silver.QUESTION_BANK
    )
    return evidence.practice_evidence(*inputs)


def practice_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subtopics that each practice covered."""
    inputs = DerivedTables(spark, data_dir).read_all(
        silver.PRACTICE_ATTEMPTS, silver.QUESTION_BANK
    )
    return evidence.practice_topics(*inputs)


def insight_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evidence from insights and their validations, mapped to every node with a matching name."""
    inputs = DerivedTables(spark, data_dir).read_all(
        silver.AI_EXTRACTED_INSIGHTS,
        silver.VALIDATED_LEARNING_INSIGHTS,
        silver.CONTENT_TAXONOMY,
    )
    return evidence.insight_evidence(*inputs)


def feedback_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evidence from pre- and post-practice self-ratings, mapped to the practice's subtopics."""
    inputs = DerivedTables(spark, data_dir).read_all(
        silver.PRE_PRACTICE_FEEDBACK,
        silver.POST_PRACTICE_FEEDBACK,
        silver.PRACTICE_ATTEMPTS,
        silver.QUESTION_BANK,
    )
    return evidence.feedback_evidence(*inputs)


def check_in_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evidence from check-in topic ratings, mapped to the nodes matching their slugs."""
    inputs = DerivedTables(spark, data_dir).read_all(
        silver.LEARNER_CHECK_IN_TOPICS, silver.CONTENT_TAXONOMY
    )
    return evidence.check_in_evidence(*inputs)


def evidence_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six evidence types per learner and concept."""
    return DerivedTables(spark, data_dir).plan(silver.LEARNER_CONCEPT_EVIDENCE)
