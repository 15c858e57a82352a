-- The grain and links of every row of the derived Gold tables.
SELECT 'dim_learner' AS table_name, user_id || '/' || profile_updated_at AS grain, user_key IS NULL AS lacks_link
FROM dim_learner
UNION ALL BY NAME
SELECT 'dim_topic' AS table_name, taxonomy_id AS grain, topic_key IS NULL AS lacks_link FROM dim_topic
UNION ALL BY NAME
SELECT 'dim_content_type' AS table_name, false AS lacks_link,
    unnest(['verbal', 'visual', 'quantitative', 'logical', 'memory_based', 'mixed']) AS grain
UNION ALL BY NAME
SELECT 'dim_reference_source' AS table_name, reference_id AS grain, reference_key IS NULL AS lacks_link
FROM dim_reference_source
UNION ALL BY NAME
SELECT 'fact_learning_interaction' AS table_name, interaction_key AS grain, user_key,
    event_id || user_key IS NULL AS lacks_link
FROM fact_learning_interaction
UNION ALL BY NAME
SELECT 'fact_practice_attempt' AS table_name, attempt_key AS grain, user_key, topic_key,
    event_id || user_key || topic_key IS NULL AS lacks_link
FROM fact_practice_attempt
UNION ALL BY NAME
SELECT 'fact_learning_session' AS table_name, session_id || '/' || user_key AS grain, user_key
FROM fact_learning_session
UNION ALL BY NAME
SELECT 'fact_learning_feedback' AS table_name, feedback_key AS grain, user_key, topic_key,
    user_key IS NULL AS lacks_link
FROM fact_learning_feedback
UNION ALL BY NAME
SELECT 'fact_ai_insight_validation' AS table_name, validation_key AS grain, user_key, topic_key, reference_key,
    event_id || user_key || topic_key || reference_key IS NULL AS lacks_link
FROM fact_ai_insight_validation
UNION ALL BY NAME
SELECT 'fact_learner_concept_state' AS table_name, user_key, topic_key,
    user_key || '/' || topic_key || '/' || state_version AS grain
FROM fact_learner_concept_state
UNION ALL BY NAME
SELECT 'agg_learner_overview_daily' AS table_name, user_key, date, user_key || '/' || date AS grain
FROM agg_learner_overview_daily
UNION ALL BY NAME
SELECT 'agg_concept_weakness_daily' AS table_name, user_key, topic_key, date,
    user_key || '/' || topic_key || '/' || date AS grain
FROM agg_concept_weakness_daily
UNION ALL BY NAME
SELECT 'agg_learning_progress_daily' AS table_name, user_key, date, user_key || '/' || date AS grain
FROM agg_learning_progress_daily
UNION ALL BY NAME
SELECT 'agg_illusion_of_learning' AS table_name, user_key, topic_key,
    user_key || '/' || topic_key || '/' || session_id AS grain
FROM agg_illusion_of_learning
UNION ALL BY NAME
SELECT 'ml_learning_difficulty_features' AS table_name, user_key, topic_key,
    user_key || '/' || topic_key || '/' || session_id AS grain
FROM difficulty_features
