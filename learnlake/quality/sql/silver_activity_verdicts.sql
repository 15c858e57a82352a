-- Each event and attempt with its required values and a map from rule to failure.
SELECT 'silver.learning_events' AS source_table, event_id AS record_id,
    [event_id, user_id, session_id, event_type, event_time::VARCHAR, ingestion_time::VARCHAR, source_system,
     event_date::VARCHAR, event_hour::VARCHAR, payload_valid::VARCHAR, processing_status] AS required, MAP {
    'invalid_event_type': event_type IS DISTINCT FROM 'ai_learning_interaction',
    'invalid_event_date': event_date != event_time::DATE,
    'invalid_event_hour': event_hour != hour(event_time),
    'payload_not_valid': payload_valid IS NOT TRUE,
    'processing_not_processed': processing_status IS DISTINCT FROM 'processed',
    'ingestion_before_event_time': ingestion_time < event_time,
    'source_system_mismatch_by_event_type': source_system IS DISTINCT FROM 'chat'
} AS verdicts
FROM silver_learning_events
UNION ALL
SELECT 'silver.practice_attempts', attempt_id,
    [attempt_id, event_id, user_id, practice_id, question_id, question_version::VARCHAR, attempt_time::VARCHAR,
     selected_option_letter, is_correct::VARCHAR, score::VARCHAR, hints_used::VARCHAR,
     attempt_duration_seconds::VARCHAR, attempt_number::VARCHAR], MAP {
    'invalid_selected_option': coalesce(selected_option_letter, '') NOT IN ('A', 'B', 'C', 'D'),
    'invalid_score': coalesce(score, -1) NOT IN (0, 1),
    'negative_hints_used': coalesce(hints_used, -1) < 0,
    'negative_attempt_duration': coalesce(attempt_duration_seconds, -1) < 0,
    'invalid_attempt_number': coalesce(attempt_number, 0) < 1,
    'missing_or_wrong_event_fk':
        event_id NOT IN (SELECT event_id FROM admitted_events WHERE event_type = 'practice_submitted'),
    'missing_question_fk': question.created_at IS NULL,
    'incorrect_is_correct_or_score': question.created_at IS NOT NULL AND (
        is_correct != (selected_option_letter = correct_option_letter)
        OR score != if(selected_option_letter = correct_option_letter, 1, 0))
}
FROM silver_practice_attempts
LEFT JOIN silver_question_bank AS question USING (question_id, question_version)
