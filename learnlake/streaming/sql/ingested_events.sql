-- The inserted events without their processing time.
SELECT event_id, user_id, session_id, event_type, event_time, source_system, raw_payload
FROM first_messages
ANTI JOIN learning_events USING (event_id)
