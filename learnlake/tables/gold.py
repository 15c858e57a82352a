"""Gold: the star schema, daily aggregates and ML tables for struggle prediction."""

from learnlake.tables.table import Table

# Grain of the model's features and predictions: learner, topic and session.
TOPIC_SESSION_KEY = ("user_key", "topic_key", "session_id")

DIM_LEARNER = Table(
    "gold",
    "dim_learner",
    key=("user_id", "profile_updated_at"),
    partitioned_by="user_key",
    schema="""
        user_key bigint, user_id string, registration_date date, preferred_language string,
        background_level string, learning_goal string, main_domain string, profile_updated_at timestamp,
        valid_from timestamp, valid_to timestamp, is_current boolean, is_active boolean""",
)

# Legacy learner dimension, for warehouses not yet migrated to SCD Type 2.
DIM_LEARNER_WITHOUT_HISTORY = DIM_LEARNER.without(
    "valid_from", "valid_to", "is_current"
)

DIM_TOPIC = Table(
    "gold",
    "dim_topic",
    key=("taxonomy_id",),
    schema="""
        topic_key bigint, taxonomy_id string, topic_id string, topic_name string,
        normalized_topic_name string, domain string, parent_topic_key bigint, taxonomy_level string,
        first_detected_at timestamp, validation_status string, is_active boolean""",
)

DIM_CONTENT_TYPE = Table(
    "gold",
    "dim_content_type",
    key=("content_type_id",),
    schema="""
        content_type_key bigint, content_type_id string, content_type_name string, category string,
        academic_orientation string, requires_logic boolean, requires_numerical_reasoning boolean,
        requires_text_interpretation boolean, requires_visual_reasoning boolean,
        requires_memorization boolean, description string""",
)

DIM_REFERENCE_SOURCE = Table(
    "gold",
    "dim_reference_source",
    key=("reference_id",),
    schema="""
        reference_key bigint, reference_id string, source_name string, source_type string,
        file_name string, reliability_level string, domain string, is_active boolean""",
)

FACT_LEARNING_INTERACTION = Table(
    "gold",
    "fact_learning_interaction",
    key=("interaction_key",),
    partitioned_by="event_time",
    schema="""
        interaction_key string, event_id string, user_key bigint, session_id string, event_time timestamp,
        event_date date, event_hour int, event_type string, source_system string,
        is_practice_event boolean""",
)

FACT_PRACTICE_ATTEMPT = Table(
    "gold",
    "fact_practice_attempt",
    key=("attempt_key",),
    partitioned_by="attempt_time",
    schema="""
        attempt_key string, attempt_id string, event_id string, user_key bigint, session_id string,
        topic_key bigint, practice_id string, question_id string, question_version int,
        attempt_time timestamp, selected_option_letter string, is_correct boolean, score double,
        hints_used int, attempt_duration_seconds int, attempt_number int""",
)

FACT_LEARNING_SESSION = Table(
    "gold",
    "fact_learning_session",
    key=("session_id", "user_key"),
    partitioned_by="session_start_time",
    schema="""
        session_id string, user_key bigint, session_start_time timestamp, session_end_time timestamp,
        session_duration_minutes int, main_source_system string, total_events bigint,
        total_attempts bigint, total_hints_used bigint, average_practice_score double,
        session_status string""",
)

FACT_LEARNING_FEEDBACK = Table(
    "gold",
    "fact_learning_feedback",
    key=("feedback_key",),
    partitioned_by="feedback_time",
    schema="""
        feedback_key string, user_key bigint, session_id string, topic_key bigint, practice_id string,
        feedback_stage string, feedback_time timestamp, ingestion_time timestamp, delay_minutes int,
        confidence_score int, perceived_understanding_score int, perceived_difficulty_score int,
        motivation_score int, stress_score int, still_confused boolean""",
)

FACT_AI_INSIGHT_VALIDATION = Table(
    "gold",
    "fact_ai_insight_validation",
    key=("validation_key",),
    partitioned_by="validation_time",
    schema="""
        validation_key string, validation_id string, insight_id string, event_id string, user_key bigint,
        session_id string, topic_key bigint, reference_key bigint, dynamic_concept_name string,
        extracted_at timestamp, validation_time timestamp, extraction_confidence double,
        semantic_match_score double, reliability_score double, contradiction_flag boolean,
        validation_status string, match_rank int""",
)

FACT_LEARNER_CONCEPT_STATE = Table(
    "gold",
    "fact_learner_concept_state",
    key=("user_key", "topic_key", "state_version"),
    partitioned_by="last_evidence_time",
    schema="""
        user_key bigint, topic_key bigint, state_version int, mastery_score double,
        difficulty_score double, confidence_score double, struggle_risk_score double,
        repeated_mistake_count bigint, last_practice_score double, evidence_count bigint,
        last_evidence_time timestamp, valid_from timestamp, valid_to timestamp, is_current boolean,
        concept_state_key string, state_calculation_version string""",
)

AGG_LEARNER_OVERVIEW_DAILY = Table(
    "gold",
    "agg_learner_overview_daily",
    key=("user_key", "date"),
    partitioned_by="date",
    schema="""
        user_key bigint, date date, total_sessions bigint, total_learning_events bigint,
        topics_practiced bigint, weak_topics_count bigint, repeated_mistakes_count bigint,
        avg_mastery_score double, at_risk_topics_count bigint, avg_reliability_score double,
        avg_motivation_score double, avg_stress_score double, avg_self_reported_understanding double""",
)

AGG_CONCEPT_WEAKNESS_DAILY = Table(
    "gold",
    "agg_concept_weakness_daily",
    key=("user_key", "topic_key", "date"),
    partitioned_by="date",
    schema="""
        user_key bigint, topic_key bigint, date date, failure_rate double, avg_score double,
        avg_hints_used double, repeated_mistake_count bigint, avg_confidence_score double,
        difficulty_score double, weakness_rank int""",
)

AGG_LEARNING_PROGRESS_DAILY = Table(
    "gold",
    "agg_learning_progress_daily",
    key=("user_key", "date"),
    partitioned_by="date",
    schema="""
        user_key bigint, date date, avg_mastery_score double, avg_practice_score double,
        total_attempts bigint, successful_attempts bigint, hint_usage_rate double,
        still_confused_rate double""",
)

AGG_ILLUSION_OF_LEARNING = Table(
    "gold",
    "agg_illusion_of_learning",
    key=TOPIC_SESSION_KEY,
    partitioned_by="user_key",
    schema="""
        user_key bigint, topic_key bigint, session_id string, confidence_before int, practice_score double,
        confidence_after int, confidence_drop int, illusion_gap_score double, illusion_flag boolean""",
)

ML_FEATURES = Table(
    "gold",
    "ml_learning_difficulty_features",
    key=TOPIC_SESSION_KEY,
    partitioned_by="user_key",
    schema="""
        user_key bigint, topic_key bigint, session_id string, avg_score_last_7_days double,
        failure_rate_last_7_days double, hints_used_last_7_days bigint, avg_attempt_duration double,
        confidence_before_avg double, confidence_after_avg double, still_confused_rate double,
        illusion_gap_score double, repeated_mistake_count bigint, extraction_confidence_avg double,
        reliability_score_avg double, overall_motivation_avg double, overall_stress_avg double,
        topic_self_reported_understanding_avg double, topic_confidence_avg double""",
)

ML_TRAINING = Table(
    "gold",
    "ml_learning_difficulty_training",
    key=TOPIC_SESSION_KEY,
    partitioned_by="training_row_created_at",
    schema=f"""{ML_FEATURES.schema},
        session_avg_score double, struggle_label double, training_row_created_at timestamp""",
)

ML_PREDICTIONS = Table(
    "gold",
    "ml_learning_difficulty_predictions",
    key=(*TOPIC_SESSION_KEY, "model_version"),
    partitioned_by="prediction_created_at",
    schema="""
        user_key bigint, topic_key bigint, session_id string, struggle_label double, prediction double,
        struggle_probability double, model_version string, prediction_created_at timestamp""",
)

SURROGATE_KEYS = {
    DIM_LEARNER: "user_key",
    DIM_TOPIC: "topic_key",
    DIM_CONTENT_TYPE: "content_type_key",
    DIM_REFERENCE_SOURCE: "reference_key",
}

DIMENSIONS = tuple(SURROGATE_KEYS)
FACTS = (
    FACT_LEARNING_INTERACTION,
    FACT_PRACTICE_ATTEMPT,
    FACT_LEARNING_SESSION,
    FACT_LEARNING_FEEDBACK,
    FACT_AI_INSIGHT_VALIDATION,
    FACT_LEARNER_CONCEPT_STATE,
)
AGGREGATES = (
    AGG_LEARNER_OVERVIEW_DAILY,
    AGG_CONCEPT_WEAKNESS_DAILY,
    AGG_LEARNING_PROGRESS_DAILY,
    AGG_ILLUSION_OF_LEARNING,
    ML_FEATURES,
)

# Tables derived from Silver on every run. Excludes the training and prediction tables, which accumulate history.
DERIVED_TABLES = (*DIMENSIONS, *FACTS, *AGGREGATES)
TABLES = (*DERIVED_TABLES, ML_TRAINING, ML_PREDICTIONS)
