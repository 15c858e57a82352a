SELECT feedback_id, user_id, session_id, feedback_time, ingestion_time, delay_minutes,
    (payload ->> 'overall_confidence_score')::INT AS overall_confidence_score,
    (payload ->> 'overall_motivation_score')::INT AS overall_motivation_score,
    (payload ->> 'overall_stress_score')::INT AS overall_stress_score,
    trim(payload ->> 'free_text', ' ') AS free_text
FROM timely_feedback
WHERE feedback_stage = 'general_check_in'
