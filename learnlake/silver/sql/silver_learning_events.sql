SELECT event_id, user_id, session_id, event_type, event_time, ingestion_time,
    lower(trim(source_system, ' ')) AS source_system,
    event_time::DATE AS event_date,
    hour(event_time)::INT AS event_hour,
    payload IS NOT NULL AS payload_valid,
    if(payload IS NULL, 'failed', 'processed') AS processing_status
FROM admitted_events
WHERE event_type = 'ai_learning_interaction'
