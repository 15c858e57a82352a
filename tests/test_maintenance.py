from learnlake.jobs import maintenance
from learnlake.sources.raw import with_payload
from learnlake.tables import bronze, gold, silver
from tests.support.frames import make_df, collect_sorted_tuples
from tests.support.records import make_answer, time_at, make_practice_event

VALIDITY_PERIOD_COLUMNS = (
    "user_key",
    "user_id",
    "valid_from",
    "valid_to",
    "is_current",
)


def make_cleaned_profiles(spark, *versions):
    """Build a silver learner profiles DataFrame from (user_id, day_offset, is_current) tuples."""
    records = [
        {
            "user_id": user_id,
            "profile_updated_at": time_at(days=day_offset),
            "is_current": is_current,
        }
        for user_id, day_offset, is_current in versions
    ]
    return make_df(spark, silver.LEARNER_PROFILES, records)


def test_purge_deletes_only_exact_source_system_matches(spark, warehouse):
    events = [
        {"source_system": source} for source in ("kafka", "Kafka", "kafka ", None, None)
    ]
    warehouse.append(
        bronze.LEARNING_EVENTS, make_df(spark, bronze.LEARNING_EVENTS, events)
    )
    for _ in range(2):
        maintenance.purge_test_events(warehouse)
        remaining_sources = collect_sorted_tuples(
            warehouse.read(bronze.LEARNING_EVENTS), "source_system"
        )
        assert remaining_sources == [(None,), (None,), ("Kafka",), ("kafka ",)]


def test_catalog_upsert_applies_nulls_and_lower_versions_but_preserves_created_at(
    spark, warehouse
):
    def upsert(*versions):
        columns = ("question_id", "question_version", "subtopic", "created_at")
        questions_df = make_df(
            spark,
            silver.QUESTION_BANK,
            [dict(zip(columns, row, strict=True)) for row in versions],
        )
        return collect_sorted_tuples(
            maintenance.update_question_catalog(warehouse, questions_df),
            *columns,
            "merge_action",
        )

    upsert(
        ("kept", 1, "old", time_at()),
        ("both", 2, "old", time_at()),
        ("both", 3, "old", time_at(days=1)),
    )
    assert upsert(
        ("both", 1, None, time_at(days=9)), ("new", 1, "new", time_at(days=9))
    ) == [
        ("both", 1, None, time_at(days=1), "updated"),
        ("kept", 1, "old", time_at(), "kept"),
        ("new", 1, "new", time_at(days=9), "inserted"),
    ]


def test_regrading_reports_new_and_renumbered_attempts(spark, warehouse):
    def regrade(*days):
        events = [
            make_practice_event(
                f"e{day}", "ada", "s", time_at(days=day), [make_answer("q", "A")]
            )
            for day in days
        ]
        parsed_df = with_payload(
            make_df(spark, bronze.LEARNING_EVENTS, events), bronze.LEARNING_EVENTS
        )
        return maintenance.regrade_attempts(
            warehouse, parsed_df, make_df(spark, silver.QUESTION_BANK, [])
        )

    regrade(1, 3)
    assert collect_sorted_tuples(
        regrade(1, 3, 2),
        "event_id",
        "attempt_number",
        "previous_attempt_number",
        "change_kind",
    ) == [
        ("e1", 1, 1, "unchanged"),
        ("e2", 2, None, "new"),
        ("e3", 3, 2, "renumbered"),
    ]


def test_backdated_version_shortens_previous_validity_period(spark, warehouse):
    maintenance.load_learner_versions(
        warehouse, make_cleaned_profiles(spark, ("b", 1, False), ("b", 5, True))
    )
    for _ in range(2):
        learners_df = maintenance.load_learner_versions(
            warehouse, make_cleaned_profiles(spark, ("b", 3, False), ("a", 9, True))
        )
        assert collect_sorted_tuples(learners_df, *VALIDITY_PERIOD_COLUMNS) == [
            (1, "b", time_at(days=1), time_at(days=3), False),
            (2, "b", time_at(days=5), None, True),
            (3, "a", time_at(days=9), None, True),
            (4, "b", time_at(days=3), time_at(days=5), False),
        ]


def test_rebuilt_dimension_can_be_migrated_to_scd2(spark, warehouse):
    legacy_table = gold.DIM_LEARNER_WITHOUT_HISTORY
    warehouse.replace(
        legacy_table, make_df(spark, legacy_table, [{"user_key": 7, "user_id": "gone"}])
    )
    profiles_df = make_cleaned_profiles(
        spark, ("b", 2, True), ("a", 1, False), ("a", 4, True)
    )
    rebuilt_df = maintenance.rebuild_current_learners(warehouse, profiles_df)
    assert rebuilt_df.columns == legacy_table.columns
    assert collect_sorted_tuples(rebuilt_df, "user_key", "user_id") == [
        (1, "a"),
        (2, "b"),
    ]

    assert collect_sorted_tuples(
        maintenance.migrate_learner_history(warehouse, profiles_df),
        *VALIDITY_PERIOD_COLUMNS,
        "migration_action",
    ) == [
        (1, "a", time_at(days=4), None, True, "updated"),
        (2, "b", time_at(days=2), None, True, "updated"),
        (3, "a", time_at(days=1), time_at(days=4), False, "appended"),
    ]
    migrated_rows = collect_sorted_tuples(warehouse.read(gold.DIM_LEARNER))
    maintenance.migrate_learner_history(warehouse, profiles_df)
    assert collect_sorted_tuples(warehouse.read(gold.DIM_LEARNER)) == migrated_rows
