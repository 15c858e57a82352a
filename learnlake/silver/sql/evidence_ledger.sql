-- The ledger without its processing time.
WITH entries AS (
    SELECT * FROM practice_evidence
    UNION ALL BY NAME SELECT * FROM insight_evidence
    UNION ALL BY NAME SELECT * FROM feedback_evidence
    UNION ALL BY NAME SELECT * FROM check_in_evidence
)
SELECT evidence_id, user_id, session_id, taxonomy_id, event_id, attempt_id, feedback_id, insight_id, validation_id,
    evidence_type, evidence_time, is_correct, score, hints_used, attempt_duration_seconds, attempt_number,
    extraction_confidence, semantic_match_score, reliability_score, contradiction_flag, confidence_score,
    perceived_understanding_score, perceived_difficulty_score, still_confused,
    CASE evidence_type
        WHEN 'practice_attempt' THEN 'silver_practice_attempts'
        WHEN 'ai_insight' THEN 'silver_ai_extracted_insights'
        WHEN 'validated_insight' THEN 'silver_validated_learning_insights'
        WHEN 'pre_feedback' THEN 'silver_pre_practice_feedback'
        WHEN 'post_feedback' THEN 'silver_post_practice_feedback'
        WHEN 'check_in' THEN 'silver_learner_check_in_topics' END AS source_table
FROM entries
