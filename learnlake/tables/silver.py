"""Silver: cleaned entities, graded attempts, insights, the content taxonomy and learner concept evidence."""

from learnlake.tables.table import Table

LEARNER_PROFILES = Table(
    "silver",
    "learner_profiles",
    key=("user_id", "profile_updated_at"),
    partitioned_by="profile_updated_at",
    schema="""
        user_id string, registration_date date, preferred_language string, background_level string,
        learning_goal string, main_domain string, profile_updated_at timestamp, ingestion_time timestamp,
        is_current boolean""",
)

QUESTION_BANK = Table(
    "silver",
    "question_bank",
    key=("question_id", "question_version"),
    schema="""
        question_id string, question_version int, question_text string, question_type string,
        domain string, topic string, subtopic string, difficulty_level int, option_a_text string,
        option_b_text string, option_c_text string, option_d_text string, correct_option_letter string,
        created_by string, generation_model string, created_at timestamp, is_active boolean,
        validation_status string, content_hash string""",
)

REFERENCE_MATERIALS = Table(
    "silver",
    "reference_materials",
    key=("reference_id",),
    schema="""
        reference_id string, batch_id string, source_type string, source_name string, file_name string,
        import_time timestamp, ingestion_time timestamp, domain string, title string, topic string,
        content_text string, reliability_level string, author_or_owner string, content_hash string,
        is_active boolean""",
)

LEARNING_EVENTS = Table(
    "silver",
    "learning_events",
    key=("event_id",),
    partitioned_by="event_time",
    schema="""
        event_id string, user_id string, session_id string, event_type string, event_time timestamp,
        ingestion_time timestamp, source_system string, event_date date, event_hour int,
        payload_valid boolean, processing_status string""",
)

PRACTICE_ATTEMPTS = Table(
    "silver",
    "practice_attempts",
    key=("attempt_id",),
    partitioned_by="attempt_time",
    bookkeeping=("answer_position",),
    schema="""
        attempt_id string, event_id string, user_id string, session_id string, practice_id string,
        question_id string, question_version int, attempt_time timestamp, selected_option_letter string,
        is_correct boolean, score double, hints_used int, attempt_duration_seconds int,
        attempt_number int, answer_position int""",
)

PRE_PRACTICE_FEEDBACK = Table(
    "silver",
    "pre_practice_feedback",
    key=("feedback_id",),
    partitioned_by="feedback_time",
    schema="""
        feedback_id string, user_id string, session_id string, practice_id string, feedback_time timestamp,
        ingestion_time timestamp, delay_minutes int, confidence_before_score int,
        perceived_understanding_before_score int, expected_difficulty_score int, free_text_before string""",
)

POST_PRACTICE_FEEDBACK = Table(
    "silver",
    "post_practice_feedback",
    key=("feedback_id",),
    partitioned_by="feedback_time",
    schema="""
        feedback_id string, user_id string, session_id string, practice_id string, feedback_time timestamp,
        ingestion_time timestamp, delay_minutes int, confidence_after_score int,
        perceived_understanding_after_score int, perceived_difficulty_score int, still_confused boolean,
        free_text_after string""",
)

LEARNER_CHECK_IN = Table(
    "silver",
    "learner_check_in",
    key=("feedback_id",),
    partitioned_by="feedback_time",
    schema="""
        feedback_id string, user_id string, session_id string, feedback_time timestamp,
        ingestion_time timestamp, delay_minutes int, overall_confidence_score int,
        overall_motivation_score int, overall_stress_score int, free_text string""",
)

LEARNER_CHECK_IN_TOPICS = Table(
    "silver",
    "learner_check_in_topics",
    key=("feedback_id", "topic_id"),
    partitioned_by="feedback_time",
    schema="""
        feedback_id string, user_id string, session_id string, topic_id string, feedback_time timestamp,
        perceived_understanding_score int, topic_confidence_score int, still_confused boolean""",
)

AI_EXTRACTED_INSIGHTS = Table(
    "silver",
    "ai_extracted_insights",
    key=("insight_id",),
    partitioned_by="extracted_at",
    schema="""
        insight_id string, event_id string, user_id string, session_id string, extracted_at timestamp,
        dynamic_concept_name string, extraction_confidence double, processing_model string,
        validation_status string, ai_attributes string""",
)

VALIDATED_LEARNING_INSIGHTS = Table(
    "silver",
    "validated_learning_insights",
    key=("insight_id",),
    partitioned_by="validation_time",
    schema="""
        validation_id string, insight_id string, reference_id string, user_id string, session_id string,
        dynamic_concept_name string, validation_time timestamp, semantic_match_score double,
        reliability_score double, contradiction_flag boolean, validation_status string,
        validation_notes string, event_id string, extraction_confidence double""",
)

CONTENT_TAXONOMY = Table(
    "silver",
    "content_taxonomy",
    key=("taxonomy_id",),
    schema="""
        taxonomy_id string, domain string, topic string, subtopic string, concept_name string,
        normalized_domain string, normalized_topic string, normalized_subtopic string,
        normalized_concept_name string, taxonomy_level string, parent_taxonomy_id string,
        source_type string, first_detected_at timestamp, last_detected_at timestamp,
        validation_status string, is_active boolean, taxonomy_hash string""",
)

LEARNER_CONCEPT_EVIDENCE = Table(
    "silver",
    "learner_concept_evidence",
    key=("evidence_id",),
    partitioned_by="evidence_time",
    run_stamps=("processing_time",),
    schema="""
        evidence_id string, user_id string, session_id string, taxonomy_id string, event_id string,
        attempt_id string, feedback_id string, insight_id string, validation_id string,
        evidence_type string, evidence_time timestamp, is_correct boolean, score double, hints_used int,
        attempt_duration_seconds int, attempt_number int, extraction_confidence double,
        semantic_match_score double, reliability_score double, contradiction_flag boolean,
        confidence_score int, perceived_understanding_score int, perceived_difficulty_score int,
        still_confused boolean, source_table string, processing_time timestamp""",
)

TABLES = (
    LEARNER_PROFILES,
    QUESTION_BANK,
    REFERENCE_MATERIALS,
    LEARNING_EVENTS,
    PRACTICE_ATTEMPTS,
    PRE_PRACTICE_FEEDBACK,
    POST_PRACTICE_FEEDBACK,
    LEARNER_CHECK_IN,
    LEARNER_CHECK_IN_TOPICS,
    AI_EXTRACTED_INSIGHTS,
    VALIDATED_LEARNING_INSIGHTS,
    CONTENT_TAXONOMY,
    LEARNER_CONCEPT_EVIDENCE,
)

# Optional: managed by a maintenance job, which creates it on first use.
QUESTION_CATALOG = Table(
    "silver",
    "question_catalog",
    key=("question_id",),
    schema="""
        question_id string, question_version int, subtopic string, correct_option_letter string,
        generation_model string, validation_status string, is_active boolean, created_at timestamp""",
)
