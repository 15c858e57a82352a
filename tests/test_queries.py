"""Tests that check each query against its reference SQL or expected properties on generated data."""

import pytest

from learnlake.gold import queries as gold
from learnlake.jobs import queries as jobs
from learnlake.ml import queries as ml
from learnlake.quality import queries as quality
from learnlake.reports import queries as reports
from learnlake.silver import queries as silver
from tests.support.expected import ExpectedResults, parametrize_queries, started_ahead
from tests.support.frames import records_of

pytestmark = pytest.mark.slow

SQL_FILE_BY_QUERY = {
    jobs.events_without_test_traffic: "events_without_test_traffic",
    silver.learner_profiles: "silver_learner_profiles",
    silver.question_bank: "silver_question_bank",
    silver.reference_materials: "silver_reference_materials",
    silver.learning_events: "silver_learning_events",
    silver.practice_attempts: "silver_practice_attempts",
    silver.pre_practice_feedback: "silver_pre_practice_feedback",
    silver.post_practice_feedback: "silver_post_practice_feedback",
    silver.check_ins: "silver_learner_check_in",
    silver.check_in_topics: "silver_learner_check_in_topics",
    silver.extracted_insights: "silver_ai_extracted_insights",
    silver.validated_insights: "silver_validated_learning_insights",
    silver.question_tree: "question_tree",
    silver.classified_concepts: "classified_concepts",
    silver.content_taxonomy: "silver_content_taxonomy",
    silver.practice_evidence: "practice_evidence",
    silver.practice_topics: "practice_topics",
    silver.insight_evidence: "insight_evidence",
    silver.feedback_evidence: "feedback_evidence",
    silver.check_in_evidence: "check_in_evidence",
    silver.evidence_ledger: "evidence_ledger",
    gold.dim_learner: "dim_learner",
    gold.dim_topic: "dim_topic",
    gold.dim_reference_source: "dim_reference_source",
    gold.interaction_facts: "fact_learning_interaction",
    gold.attempt_facts: "fact_practice_attempt",
    gold.session_facts: "fact_learning_session",
    gold.sessions_including_practice: "sessions_including_practice",
    gold.feedback_facts: "fact_learning_feedback",
    gold.validation_facts: "fact_ai_insight_validation",
    gold.concept_state: "fact_learner_concept_state",
    gold.concept_state_history: "concept_state_history",
    gold.learner_overview_daily: "agg_learner_overview_daily",
    gold.concept_weakness_daily: "agg_concept_weakness_daily",
    gold.learning_progress_daily: "agg_learning_progress_daily",
    gold.illusion_of_learning: "agg_illusion_of_learning",
    gold.profile_as_of_event: "profile_as_of_event",
    quality.raw_table_profile: "raw_table_profile",
    quality.repeated_raw_keys: "repeated_raw_keys",
    quality.orphan_raw_keys: "orphan_raw_keys",
    quality.deduplicated_events: "deduplicated_events",
    quality.bronze_envelope_checks: "bronze_envelope_checks",
    quality.bronze_content_checks: "bronze_content_checks",
    quality.bronze_admitted_rows: "bronze_admitted_rows",
    quality.silver_catalog_checks: "silver_catalog_checks",
    quality.silver_activity_checks: "silver_activity_checks",
    quality.silver_feedback_checks: "silver_feedback_checks",
    quality.silver_insight_checks: "silver_insight_checks",
    quality.silver_taxonomy_evidence_checks: "silver_taxonomy_evidence_checks",
    quality.taxonomy_violations: "taxonomy_violations",
    ml.trailing_week_history: "trailing_week_history",
    ml.prior_feedback_history: "prior_feedback_history",
    ml.prior_concept_state: "prior_concept_state",
    ml.difficulty_features: "difficulty_features",
    reports.weakest_subtopics: "weakest_subtopics",
    reports.mastery_rollup: "mastery_rollup",
    reports.repeated_mistakes: "repeated_mistakes",
    reports.question_performance: "question_performance",
}

# Columns the reference SQL cannot reproduce: run timestamps, opaque IDs, free-form text and model output.
IGNORED_COLUMNS = {
    silver.evidence_ledger: ["processing_time"],
}


@pytest.fixture(scope="module")
def expected(test_data):
    return ExpectedResults(test_data / "sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, test_data):
    with started_ahead(
        request, lambda query: records_of(query(spark, str(test_data / "sf0.01")))
    ) as futures:
        yield futures


@pytest.fixture
def result(results, query):
    return results[query].result()


@parametrize_queries(reports.active_learners)
def test_active_learner_estimates_are_close_to_exact_counts(result, expected):
    exact_by_date = {
        row["date"]: row for row in expected.records("exact_active_learners")
    }
    assert {row["date"]: row["event_rows"] for row in result} == {
        day: row["event_rows"] for day, row in exact_by_date.items()
    }
    for row in result:
        for metric in ("learners", "sessions", "learners_7_days"):
            assert row[metric] == pytest.approx(
                exact_by_date[row["date"]][metric], rel=0.05, abs=2
            )
