SELECT event_id, user_id, session_id, event_type, event_time, ingestion_time, source_system, raw_payload,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM parsed_events
WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY sha256(json_merge_patch('{}', json_object(
        'event_id', event_id, 'user_id', user_id, 'session_id', session_id, 'event_type', event_type,
        'event_time', strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'),
        'ingestion_time', strftime(ingestion_time, '%Y-%m-%dT%H:%M:%S.%gZ'),
        'source_system', source_system, 'raw_payload', raw_payload))::VARCHAR), event_time, ingestion_time)
