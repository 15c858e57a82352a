SELECT feedback_id, user_id, session_id, practice_id, feedback_time, ingestion_time, delay_minutes,
    (payload ->> 'confidence_after_score')::INT AS confidence_after_score,
    (payload ->> 'perceived_understanding_after_score')::INT AS perceived_understanding_after_score,
    (payload ->> 'perceived_difficulty_score')::INT AS perceived_difficulty_score,
    (payload ->> 'still_confused')::BOOLEAN AS still_confused,
    trim(payload ->> 'free_text_after', ' ') AS free_text_after
FROM timely_feedback
WHERE feedback_stage = 'after_practice'
