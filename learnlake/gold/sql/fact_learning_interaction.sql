SELECT sha256(concat_ws('||', event_id, user_id, session_id)) AS interaction_key,
    event_id, user_key, session_id, event_time, event_date, event_hour, event_type, source_system,
    event_type = 'practice_submitted' AS is_practice_event
FROM silver_learning_events
JOIN current_learners USING (user_id)
WHERE 'learning_events/' || event_id NOT IN (FROM distrusted)
