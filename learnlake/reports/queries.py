"""Entry points that compute reports directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from learnlake.plans.derived import FEATURE_HISTORIES, DerivedTables
from learnlake.reports import mastery, monitoring, practice
from learnlake.runtime.concurrency import run_concurrently
from learnlake.silver.activity import grade_answers, explode_submitted_answers
from learnlake.silver.taxonomy import map_questions_to_subtopics, question_tree
from learnlake.sources.raw import read_raw
from learnlake.tables import bronze, gold, silver


def weakest_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank practised subtopics by ascending mastery, using only practice events and the question bank."""
    tables = DerivedTables(spark, data_dir)
    events, questions = run_concurrently(
        spark,
        lambda: tables.usable(bronze.LEARNING_EVENTS),
        lambda: tables.read(silver.QUESTION_BANK),
    )
    mapped_questions = questions.join(
        map_questions_to_subtopics(questions), list(silver.QUESTION_BANK.key)
    )
    graded_answers = grade_answers(
        explode_submitted_answers(events), mapped_questions, "taxonomy_id"
    ).filter("taxonomy_id IS NOT NULL")
    return mastery.weakest_subtopics(graded_answers, question_tree(questions))


def mastery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll mastery up the topic hierarchy so that each node includes all its descendants."""
    inputs = DerivedTables(spark, data_dir).read_all(
        gold.FACT_LEARNER_CONCEPT_STATE, gold.DIM_TOPIC
    )
    return mastery.mastery_rollup(*inputs)


def repeated_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions each learner got wrong more than once, and whether the latest attempt was correct."""
    return practice.repeated_mistakes(
        DerivedTables(spark, data_dir).usable(silver.PRACTICE_ATTEMPTS)
    )


def question_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question version's first-attempt metrics, most selected wrong option and suspect answer key flag."""
    tables = DerivedTables(spark, data_dir)
    return practice.question_performance(
        tables.usable(silver.PRACTICE_ATTEMPTS), tables.read(silver.QUESTION_BANK)
    )


def active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day active learners and daily sessions from all raw events."""
    return monitoring.estimate_active_learners(
        read_raw(spark, data_dir, bronze.LEARNING_EVENTS)
    )
