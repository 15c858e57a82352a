SELECT sha256(concat_ws('||', 'practice_attempt', attempt_id, subtopic_node)) AS evidence_id,
    'practice_attempt' AS evidence_type, attempt_time AS evidence_time, user_id, session_id,
    subtopic_node AS taxonomy_id, event_id, attempt_id, is_correct, score, hints_used, attempt_duration_seconds,
    attempt_number
FROM silver_practice_attempts
JOIN question_paths USING (question_id, question_version)
