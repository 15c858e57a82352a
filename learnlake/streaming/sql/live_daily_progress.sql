SELECT user_id, event_time::DATE AS date,
    count(*) AS total_attempts, count(*) FILTER (is_correct) AS successful_attempts,
    avg(score) AS avg_practice_score, count(*) FILTER (hints_used > 0) / count(*) AS hint_usage_rate
FROM first_messages
WHERE event_type = 'practice_submitted' AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
