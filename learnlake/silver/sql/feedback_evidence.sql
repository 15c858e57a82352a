WITH forms AS (
    SELECT 'pre_feedback' AS evidence_type, feedback_id, user_id, session_id, practice_id, feedback_time,
        confidence_before_score AS confidence_score,
        perceived_understanding_before_score AS perceived_understanding_score,
        expected_difficulty_score AS perceived_difficulty_score,
        NULL::BOOLEAN AS still_confused
    FROM silver_pre_practice_feedback
    UNION ALL
    SELECT 'post_feedback', feedback_id, user_id, session_id, practice_id, feedback_time,
        confidence_after_score, perceived_understanding_after_score, perceived_difficulty_score, still_confused
    FROM silver_post_practice_feedback
)
SELECT sha256(concat_ws('||', evidence_type, feedback_id, taxonomy_id)) AS evidence_id,
    evidence_type, feedback_time AS evidence_time, user_id, session_id, taxonomy_id, feedback_id,
    confidence_score, perceived_understanding_score, perceived_difficulty_score, still_confused
FROM forms
JOIN (SELECT DISTINCT practice_id, user_id, taxonomy_id FROM practice_topics) USING (practice_id, user_id)
