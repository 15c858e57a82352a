WITH spans AS (
    SELECT session_id, user_key, min(event_time) AS session_start_time, max(event_time) AS session_end_time,
        ((date_diff('second', min(event_time), max(event_time)) + 30) // 60)::INT AS session_duration_minutes,
        first(source_system ORDER BY event_time, event_id) AS main_source_system,
        count(*) AS total_events
    FROM fact_learning_interaction
    GROUP BY ALL
)
SELECT spans.*,
    count(attempt_key) AS total_attempts,
    coalesce(sum(hints_used), 0)::BIGINT AS total_hints_used,
    avg(score) AS average_practice_score,
    if(count(attempt_key) > 0, 'completed', 'interrupted') AS session_status
FROM spans
LEFT JOIN fact_practice_attempt USING (session_id, user_key)
GROUP BY ALL
