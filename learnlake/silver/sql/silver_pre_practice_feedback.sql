SELECT feedback_id, user_id, session_id, practice_id, feedback_time, ingestion_time, delay_minutes,
    (payload ->> 'confidence_before_score')::INT AS confidence_before_score,
    (payload ->> 'perceived_understanding_before_score')::INT AS perceived_understanding_before_score,
    (payload ->> 'expected_difficulty_score')::INT AS expected_difficulty_score,
    trim(payload ->> 'free_text_before', ' ') AS free_text_before
FROM timely_feedback
WHERE feedback_stage = 'before_practice'
