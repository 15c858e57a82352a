"""Bronze: raw records as ingested."""

from learnlake.tables.table import RawTable

LEARNER_PROFILES = RawTable(
    "bronze",
    "learner_profiles",
    key=("user_id", "profile_updated_at"),
    partitioned_by="ingestion_time",
    own_time="profile_updated_at",
    schema="""
        user_id string, profile_updated_at timestamp, ingestion_time timestamp, source_system string,
        raw_payload string""",
    payload_schema="""
        registration_date string, preferred_language string, declared_background_level string,
        learning_goal string, main_domain string""",
)

QUESTION_BANK = RawTable(
    "bronze",
    "question_bank",
    key=("question_id", "question_version"),
    partitioned_by="ingestion_time",
    own_time="created_at",
    schema="""
        question_id string, question_version int, source_system string, created_at timestamp,
        ingestion_time timestamp, raw_payload string""",
    payload_schema="""
        question_text string, question_type string, domain string, topic string, subtopic string,
        difficulty_level int, option_a_text string, option_b_text string, option_c_text string,
        option_d_text string, correct_option_letter string, created_by string, generation_model string,
        validation_status string, is_active boolean, content_hash string""",
)

REFERENCE_MATERIALS = RawTable(
    "bronze",
    "reference_materials",
    key=("reference_id",),
    own_time="import_time",
    schema="""
        reference_id string, batch_id string, source_type string, source_name string, file_name string,
        import_time timestamp, ingestion_time timestamp, raw_payload string""",
    payload_schema="""
        title string, domain string, topic string, page_number int, content_text string,
        author_or_owner string, reliability_level string""",
)

LEARNING_EVENTS = RawTable(
    "bronze",
    "learning_events",
    key=("event_id",),
    partitioned_by="ingestion_time",
    own_time="event_time",
    schema="""
        event_id string, user_id string, session_id string, event_type string, event_time timestamp,
        ingestion_time timestamp, source_system string, raw_payload string""",
    payload_schema="""
        processing_model string, possible_confusion boolean, important_points array<string>,
        detected_concepts array<string>, difficulty_indicators array<string>,
        practice_id string,
        answers array<struct<
            question_id string, question_version int, selected_option_letter string, hints_used int,
            attempt_duration_seconds int>>""",
)

LEARNING_FEEDBACK = RawTable(
    "bronze",
    "learning_feedback",
    key=("feedback_id",),
    partitioned_by="ingestion_time",
    own_time="feedback_time",
    schema="""
        feedback_id string, user_id string, session_id string, practice_id string, feedback_stage string,
        feedback_time timestamp, ingestion_time timestamp, raw_payload string""",
    payload_schema="""
        confidence_before_score int, perceived_understanding_before_score int,
        expected_difficulty_score int, free_text_before string,
        confidence_after_score int, perceived_understanding_after_score int,
        perceived_difficulty_score int, still_confused boolean, free_text_after string,
        overall_confidence_score int, overall_motivation_score int, overall_stress_score int,
        free_text string,
        topics_feedback array<struct<
            topic_id string, perceived_understanding_score int, confidence_score int,
            still_confused boolean>>""",
)

TABLES = (
    LEARNER_PROFILES,
    QUESTION_BANK,
    REFERENCE_MATERIALS,
    LEARNING_EVENTS,
    LEARNING_FEEDBACK,
)
