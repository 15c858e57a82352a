WITH forms AS (
    SELECT 'before_practice' AS feedback_stage, *,
        confidence_before_score AS confidence_score,
        perceived_understanding_before_score AS perceived_understanding_score,
        expected_difficulty_score AS perceived_difficulty_score
    FROM silver_pre_practice_feedback
    WHERE 'pre_practice_feedback/' || feedback_id NOT IN (FROM distrusted)
    UNION ALL BY NAME
    SELECT 'after_practice' AS feedback_stage, *,
        confidence_after_score AS confidence_score,
        perceived_understanding_after_score AS perceived_understanding_score
    FROM silver_post_practice_feedback
    WHERE 'post_practice_feedback/' || feedback_id NOT IN (FROM distrusted)
    UNION ALL BY NAME
    SELECT 'general_check_in' AS feedback_stage, rating.*, ingestion_time, delay_minutes, topic_key,
        topic_confidence_score AS confidence_score,
        overall_motivation_score AS motivation_score,
        overall_stress_score AS stress_score
    FROM silver_learner_check_in_topics AS rating
    JOIN silver_learner_check_in USING (feedback_id)
    LEFT JOIN topic_keys_by_name
        ON normalized_topic_name = lower(trim(replace(regexp_replace(topic_id, '^topic_', ''), '_', ' '), ' '))
    WHERE 'learner_check_in/' || feedback_id NOT IN (FROM distrusted)
        AND 'learner_check_in_topics/' || feedback_id || '||' || topic_id NOT IN (FROM distrusted)
)
SELECT sha256(concat_ws('||', feedback_stage, feedback_id, topic_id, user_id)) AS feedback_key,
    user_key, session_id, topic_key, practice_id, feedback_stage, feedback_time, ingestion_time, delay_minutes,
    confidence_score, perceived_understanding_score, perceived_difficulty_score, motivation_score, stress_score,
    still_confused
FROM forms
JOIN current_learners USING (user_id)
