SELECT feedback_id, feedback_stage, feedback_time, ingestion_time,
    delay_seconds / 60 AS delay_minutes,
    delay_seconds / 3600 AS delay_hours,
    CASE WHEN feedback_time IS NULL OR ingestion_time IS NULL THEN 'INVALID_TIMESTAMP'
         WHEN delay_seconds < 0 THEN 'INVALID_NEGATIVE_DELAY'
         WHEN delay_seconds <= 172800 THEN 'ACCEPTED'
         ELSE 'TOO_LATE' END AS late_arrival_status
FROM parsed_feedback
