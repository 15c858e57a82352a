-- Each form and topic rating with its required values and a map from rule to failure.
WITH forms AS (
    SELECT 'silver.pre_practice_feedback' AS source_table, feedback_id, user_id, feedback_time, ingestion_time,
        delay_minutes, [practice_id] AS also_required,
        [confidence_before_score, perceived_understanding_before_score, expected_difficulty_score] AS ratings
    FROM silver_pre_practice_feedback
    UNION ALL
    SELECT 'silver.post_practice_feedback', feedback_id, user_id, feedback_time, ingestion_time,
        delay_minutes, [practice_id, still_confused::VARCHAR],
        [confidence_after_score, perceived_understanding_after_score, perceived_difficulty_score]
    FROM silver_post_practice_feedback
    UNION ALL
    SELECT 'silver.learner_check_in', feedback_id, user_id, feedback_time, ingestion_time,
        delay_minutes, [], [overall_confidence_score, overall_motivation_score, overall_stress_score]
    FROM silver_learner_check_in
)
SELECT source_table, feedback_id AS record_id,
    [feedback_id, user_id, feedback_time::VARCHAR, ingestion_time::VARCHAR, delay_minutes::VARCHAR]
        || also_required || ratings::VARCHAR[] AS required, MAP {
    'score_out_of_range_1_10': len([rating FOR rating IN ratings IF rating BETWEEN 1 AND 10]) < 3,
    'ingestion_before_feedback_time': ingestion_time < feedback_time,
    'negative_delay_minutes': coalesce(delay_minutes, -1) < 0
} AS verdicts
FROM forms
UNION ALL
SELECT 'silver.learner_check_in_topics', feedback_id || '||' || topic_id,
    [feedback_id, user_id, topic_id, feedback_time::VARCHAR, perceived_understanding_score::VARCHAR,
     topic_confidence_score::VARCHAR, still_confused::VARCHAR], MAP {
    'score_out_of_range_1_10': coalesce(perceived_understanding_score, 0) NOT BETWEEN 1 AND 10
        OR coalesce(topic_confidence_score, 0) NOT BETWEEN 1 AND 10,
    'missing_or_mismatched_check_in_parent': NOT EXISTS (
        SELECT 1 FROM silver_learner_check_in AS parent
        WHERE parent.feedback_id = rating.feedback_id AND parent.user_id = rating.user_id
            AND parent.session_id IS NOT DISTINCT FROM rating.session_id)
}
FROM silver_learner_check_in_topics AS rating
