"""Test ties, nulls and threshold boundaries in reports and dimensions against hand-computed results."""

import pytest

from learnlake.gold import aggregates, dimensions, facts
from learnlake.gold.mastery import concept_state_history
from learnlake.ml.features import get_prior_concept_state
from learnlake.operators.frames import create_literal_df
from learnlake.quality import profiling
from learnlake.quality.queries import find_hierarchy_violations
from learnlake.reports import mastery
from learnlake.reports.practice import question_performance, repeated_mistakes
from learnlake.silver.evidence import practice_topics
from learnlake.silver.taxonomy import classify_concepts
from learnlake.tables import bronze, gold, silver
from tests.support.frames import make_df, collect_sorted_tuples
from tests.support.records import (
    copy_with_overrides,
    make_answer,
    time_at,
    make_pre_practice_feedback,
    make_practice_event,
    make_profile,
    make_question,
)


def create_df_from_rows(spark, table, columns: str, *rows):
    return make_df(
        spark, table, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def test_weakness_rank_breaks_ties_by_topic_key_and_is_null_without_signals(spark):
    attempts_df = create_df_from_rows(
        spark,
        gold.FACT_PRACTICE_ATTEMPT,
        "user_key topic_key attempt_time is_correct score",
        *[
            (1, 1, time_at(), True, 1.0),
            (1, 3, time_at(), False, 0.0),
            (1, 2, time_at(), False, 0.0),
            (1, 4, time_at(), None, 0.0),
        ],
        (1, None, time_at(), False, 0.0),
    )
    unobserved_row = (1, 5, time_at(), True)
    state_df = create_df_from_rows(
        spark,
        gold.FACT_LEARNER_CONCEPT_STATE,
        "user_key topic_key valid_from is_current",
        unobserved_row,
    )
    ranked_df = aggregates.concept_weakness_daily(
        attempts_df, make_df(spark, gold.FACT_LEARNING_FEEDBACK, []), state_df
    )
    expected = [(1, 0.0, 4), (2, 1.0, 1), (3, 1.0, 2), (4, 0.0, 3), (5, None, None)]
    assert (
        collect_sorted_tuples(ranked_df, "topic_key", "failure_rate", "weakness_rank")
        == expected
    )


def test_repeated_mistake_requires_two_failures_and_is_resolved_if_latest_attempt_is_correct(
    spark,
):
    outcomes = {
        "once": [False, None, True],
        "overcome": [False, False, True],
        "relapse": [False, True, False],
    }
    rows = [
        ("ada", question_id, i, time_at(days=i), is_correct)
        for question_id in outcomes
        for i, is_correct in enumerate(outcomes[question_id])
    ]
    columns = "user_id question_id attempt_number attempt_time is_correct"
    attempts_df = create_df_from_rows(spark, silver.PRACTICE_ATTEMPTS, columns, *rows)
    assert collect_sorted_tuples(repeated_mistakes(attempts_df)) == [
        ("ada", "overcome", 3, 2, time_at(), time_at(days=1), True),
        ("ada", "relapse", 3, 2, time_at(), time_at(days=2), False),
    ]


def test_answer_key_is_suspect_only_if_wrong_option_has_strictly_more_first_attempts(
    spark,
):
    selections = {"easy": "AA", "tied": "ADCB", "suspect": "ACCD"}
    rows = [
        (question_id, 1, 1, letter, letter == "A")
        for question_id in selections
        for letter in selections[question_id]
    ]
    columns = (
        "question_id question_version attempt_number selected_option_letter is_correct"
    )
    attempts_df = create_df_from_rows(
        spark, silver.PRACTICE_ATTEMPTS, columns, *rows, ("easy", 1, 2, "B", False)
    )
    answer_keys = [(question_id, 1, "A") for question_id in selections]
    questions_df = create_df_from_rows(
        spark,
        silver.QUESTION_BANK,
        "question_id question_version correct_option_letter",
        *answer_keys,
    )
    performance_df = question_performance(attempts_df, questions_df)
    assert collect_sorted_tuples(
        performance_df,
        "question_id",
        "success_rate",
        "top_wrong_option",
        "is_key_suspect",
    ) == [
        ("easy", 1.0, None, False),
        ("suspect", 0.25, "C", True),
        ("tied", 0.25, "B", False),
    ]


def test_subtopic_ranking_weights_learners_equally_and_weak_threshold_is_exclusive(
    spark,
):
    scores = {
        ("x", "ada"): [1, 1, 1, 0, 0],
        ("y", "ada"): [1],
        ("y", "ben"): [1, 0, 0, 0, 0],
        ("z", "ada"): [0],
    }
    answer_rows = [(*key, float(score)) for key in scores for score in scores[key]]
    subtopic_rows = [("x", "stacks"), ("y", "heaps"), ("z", "trees"), ("idle", "lists")]
    taxonomy_df = create_df_from_rows(
        spark,
        silver.CONTENT_TAXONOMY,
        "taxonomy_id normalized_subtopic",
        *subtopic_rows,
    )
    answers_df = create_literal_df(
        spark, answer_rows, "taxonomy_id string, user_id string, score double"
    )
    ranked_df = mastery.weakest_subtopics(answers_df, taxonomy_df)
    expected = [(1, "trees", 0.0, 1), (2, "heaps", 0.6, 1), (3, "stacks", 0.6, 0)]
    assert (
        collect_sorted_tuples(
            ranked_df,
            "weakness_rank",
            "normalized_subtopic",
            "mean_mastery",
            "weak_learners",
        )
        == expected
    )


def test_mastery_rollup_excludes_null_scores_and_non_current_states(spark):
    topics_df = create_df_from_rows(
        spark,
        gold.DIM_TOPIC,
        "topic_key parent_topic_key",
        (1, None),
        (2, 1),
        (3, 2),
        (4, 1),
    )
    rows = [
        (1, 2, 0.2, True),
        (1, 3, 0.4, True),
        (2, 3, 0.9, True),
        (3, 3, None, True),
        (4, 4, 1.0, False),
    ]
    state_df = create_df_from_rows(
        spark,
        gold.FACT_LEARNER_CONCEPT_STATE,
        "user_key topic_key mastery_score is_current",
        *rows,
    )
    columns = (
        "topic_key",
        "depth",
        "subtree_nodes",
        "state_rows",
        "learner_count",
        "mean_mastery",
    )
    expected = [
        (1, 0, 4, 3, 2, 0.5),
        (2, 1, 2, 3, 2, 0.5),
        (3, 2, 1, 2, 2, 0.65),
        (4, 1, 1, 0, 0, None),
    ]
    assert (
        collect_sorted_tuples(mastery.mastery_rollup(state_df, topics_df), *columns)
        == expected
    )


@pytest.fixture(scope="module")
def state_history(spark):
    attempts = [
        (time_at(), False),
        (time_at(hours=1), False),
        (time_at(days=2), True),
        (time_at(days=2, hours=1), True),
    ]
    rows = [
        ("ada", "t", "practice_attempt", attempt_time, is_correct, float(is_correct))
        for attempt_time, is_correct in attempts
    ]
    columns = "user_id taxonomy_id evidence_type evidence_time is_correct score"
    return concept_state_history(
        create_df_from_rows(spark, silver.LEARNER_CONCEPT_EVIDENCE, columns, *rows),
        create_df_from_rows(
            spark, gold.DIM_LEARNER, "user_key user_id is_current", (1, "ada", True)
        ),
        create_df_from_rows(spark, gold.DIM_TOPIC, "topic_key taxonomy_id", (7, "t")),
    )


def test_state_history_has_one_cumulative_version_per_evidence_day(state_history):
    columns = (
        "state_version",
        "valid_from",
        "valid_to",
        "mastery_score",
        "repeated_mistake_count",
        "evidence_count",
    )
    assert collect_sorted_tuples(state_history, *columns) == [
        (1, time_at(hours=1), time_at(days=2, hours=1), 0.0, 1, 2),
        (2, time_at(days=2, hours=1), None, 0.5, 1, 4),
    ]


def test_prior_state_uses_latest_version_strictly_before_session_start(
    spark, state_history
):
    start_times = [
        time_at(hours=1),
        time_at(hours=1, microseconds=1),
        time_at(days=2, minutes=30),
        time_at(days=900),
    ]
    rows = [(1, 7, f"s{i}", start_time) for i, start_time in enumerate(start_times)]
    attempts_df = create_df_from_rows(
        spark,
        gold.FACT_PRACTICE_ATTEMPT,
        "user_key topic_key session_id attempt_time",
        *rows,
    )
    columns = (
        "session_id",
        "state_version",
        "historical_mastery_score",
        "repeated_mistake_count",
    )
    expected = [
        ("s0", None, None, 0),
        ("s1", 1, 0.0, 1),
        ("s2", 1, 0.0, 1),
        ("s3", 2, 0.5, 1),
    ]
    assert (
        collect_sorted_tuples(
            get_prior_concept_state(attempts_df, state_history), *columns
        )
        == expected
    )


def test_session_requires_an_event_and_is_completed_if_it_has_an_attempt(spark):
    event_rows = [
        ("e1", 1, "s1", time_at(), "chat"),
        ("e2", 1, "s1", time_at(seconds=90), "app"),
        ("e3", 1, "s2", time_at(), "chat"),
    ]
    columns = "event_id user_key session_id event_time source_system"
    attempt_rows = [(1, "s1", 1.0), (1, "s1", 0.0), (1, "unseen", 1.0)]
    sessions_df = facts.session_facts(
        create_df_from_rows(
            spark, gold.FACT_LEARNING_INTERACTION, columns, *event_rows
        ),
        create_df_from_rows(
            spark,
            gold.FACT_PRACTICE_ATTEMPT,
            "user_key session_id score",
            *attempt_rows,
        ),
    )
    output_columns = (
        "session_id",
        "session_duration_minutes",
        "main_source_system",
        "average_practice_score",
        "session_status",
    )
    assert collect_sorted_tuples(sessions_df, *output_columns) == [
        ("s1", 2, "chat", 0.5, "completed"),
        ("s2", 0, "chat", None, "interrupted"),
    ]


def test_deactivated_topic_keeps_surrogate_key_and_is_marked_inactive(spark):
    def make_taxonomy_df(**active_by_id):
        rows = [
            (taxonomy_id, "domain", "approved", is_active)
            for taxonomy_id, is_active in active_by_id.items()
        ]
        return create_df_from_rows(
            spark,
            silver.CONTENT_TAXONOMY,
            "taxonomy_id taxonomy_level validation_status is_active",
            *rows,
        )

    reloaded_df = dimensions.topic_dimension(
        make_taxonomy_df(b=False, a=True, c=False),
        dimensions.topic_dimension(make_taxonomy_df(b=True)),
    )
    assert collect_sorted_tuples(
        reloaded_df, "topic_key", "taxonomy_id", "is_active"
    ) == [(1, "b", False), (2, "a", True)]


def test_content_type_dimension_maps_types_to_required_skills(spark):
    skill_columns = [
        column
        for column in gold.DIM_CONTENT_TYPE.columns
        if column.startswith("requires_")
    ]
    rows = dimensions.content_type_dimension(spark).collect()
    assert [
        (*row[:2], [column.split("_")[1] for column in skill_columns if row[column]])
        for row in rows
    ] == [
        (1, "verbal", ["text"]),
        (2, "visual", ["visual"]),
        (3, "quantitative", ["logic", "numerical"]),
        (4, "logical", ["logic"]),
        (5, "memory_based", ["text", "memorization"]),
        (6, "mixed", ["logic", "text", "visual"]),
    ]
    assert len({row.description for row in rows}) == 6


def test_column_profile_counts_nulls_blanks_and_category_values_separately(spark):
    table = bronze.LEARNING_EVENTS
    profile_df = profiling.profile_columns(
        create_df_from_rows(
            spark, table, "event_type", *zip(["a", "a", " ", "", None])
        ),
        table,
    )
    assert collect_sorted_tuples(
        profile_df.filter("column_name = 'event_type'").drop(
            "table_name", "column_name"
        )
    ) == [
        ("blanks", None, 2, 5),
        ("nulls", None, 1, 5),
        ("value", "", 1, 5),
        ("value", " ", 1, 5),
        ("value", "a", 2, 5),
    ]


def test_duplicate_key_report_distinguishes_redeliveries_from_conflicts(spark):
    rows = [("copy", time_at(), "x")] * 2 + [
        ("resent", time_at(days=day), "x") for day in (0, 1)
    ]
    rows += [
        (None, time_at(), "x"),
        (None, time_at(), None),
        ("single", time_at(), "x"),
    ]
    events_df = create_df_from_rows(
        spark, bronze.LEARNING_EVENTS, "event_id ingestion_time raw_payload", *rows
    )
    assert collect_sorted_tuples(
        profiling.find_duplicate_keys(events_df, bronze.LEARNING_EVENTS).drop(
            "source_table"
        )
    ) == [
        ("__NULL__", 2, 2, 2, time_at(), time_at()),
        ("copy", 2, 1, 1, time_at(), time_at()),
        ("resent", 2, 2, 1, time_at(), time_at(days=1)),
    ]


def test_orphan_key_report_counts_each_reference_and_ignores_nulls(spark):
    answers = [
        make_answer("q", "A"),
        make_answer("q", "A", version=2),
        make_answer("q", "B", version=2),
        make_answer(None, "A"),
        None,
    ]
    feedback_records = [
        make_pre_practice_feedback("f1", "ada", "s1", time_at(), (5, 5, 5)),
        make_pre_practice_feedback("f2", None, "s2", time_at(), (5, 5, 5)),
    ]
    orphans_df = profiling.find_orphan_keys(
        make_df(
            spark,
            bronze.LEARNER_PROFILES,
            [copy_with_overrides(make_profile("ada"), raw_payload=None)],
        ),
        make_df(spark, bronze.QUESTION_BANK, [make_question("q", "Topic", "Subtopic")]),
        make_df(
            spark,
            bronze.LEARNING_EVENTS,
            [make_practice_event("p1", "Ada", "s1", time_at(), answers)],
        ),
        make_df(spark, bronze.LEARNING_FEEDBACK, feedback_records),
    )
    expected = [
        ("answer_question", "q||2", 2),
        ("event_user", "Ada", 1),
        ("feedback_practice", "practice of s2", 1),
    ]
    assert collect_sorted_tuples(orphans_df) == expected


@pytest.fixture
def questions(spark):
    topic_paths = [
        ("Memory", "Paging"),
        (" MEMORY", "paging "),
        ("Hardware", "Memory"),
        ("Memory", None),
    ]
    rows = [(f"q{i}", 1, "Computing", *path) for i, path in enumerate(topic_paths)]
    return create_df_from_rows(
        spark,
        silver.QUESTION_BANK,
        "question_id question_version domain topic subtopic",
        *rows,
    )


def test_practice_subtopics_are_grouped_by_normalized_name(spark, questions):
    rows = [
        ("p", question_id, 1)
        for question_id in ("q0", "q0", "q1", "q2", "q3", "unknown")
    ]
    attempts_df = create_df_from_rows(
        spark,
        silver.PRACTICE_ATTEMPTS,
        "practice_id question_id question_version",
        *rows,
    )
    assert collect_sorted_tuples(
        practice_topics(attempts_df, questions), "attempt_count"
    ) == [(1,), (3,)]


def test_concept_classification_prefers_topic_match_over_subtopic_match(
    spark, questions
):
    concept_rows = [("i1", "memory"), ("i2", "PAGING"), ("i3", "pag ing")]
    insights_df, validations_df = (
        create_df_from_rows(
            spark, table, "insight_id dynamic_concept_name", *concept_rows
        )
        for table in (silver.AI_EXTRACTED_INSIGHTS, silver.VALIDATED_LEARNING_INSIGHTS)
    )
    classified_df = classify_concepts(
        questions,
        make_df(spark, silver.REFERENCE_MATERIALS, []),
        insights_df,
        validations_df,
    )
    expected = [
        ("i1", "use_existing_topic"),
        ("i2", "use_existing_subtopic"),
        ("i3", "new_concept_candidate"),
    ]
    assert (
        collect_sorted_tuples(classified_df, "insight_id", "taxonomy_action")
        == expected
    )


def test_hierarchy_violations_are_reported_once_per_node_and_rule(spark, warehouse):
    valid_nodes = [("d", "domain", None), ("t", "topic", "d"), ("s", "subtopic", "t")]
    concept_nodes = [
        ("under_subtopic", "concept", "s"),
        ("under_topic", "concept", "t"),
        ("under_domain", "concept", "d"),
    ]
    invalid_nodes = [
        ("nested", "domain", "d"),
        ("loose", "topic", None),
        ("orphan", "topic", "?"),
        ("both", "domain", "?"),
    ]
    columns = "taxonomy_id taxonomy_level parent_taxonomy_id"
    taxonomy_df = create_df_from_rows(
        spark,
        silver.CONTENT_TAXONOMY,
        columns,
        *valid_nodes,
        *concept_nodes,
        *invalid_nodes,
    )
    warehouse.replace(silver.CONTENT_TAXONOMY, taxonomy_df)
    assert collect_sorted_tuples(
        find_hierarchy_violations(warehouse),
        "taxonomy_id",
        "taxonomy_level",
        "rule_name",
    ) == [
        ("both", "domain", "invalid_parent_level"),
        ("both", "domain", "missing_parent"),
        ("loose", "topic", "invalid_parent_level"),
        ("nested", "domain", "invalid_parent_level"),
        ("orphan", "topic", "missing_parent"),
        ("under_domain", "concept", "invalid_parent_level"),
    ]
