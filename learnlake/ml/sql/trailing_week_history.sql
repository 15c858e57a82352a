SELECT anchor.*,
    count(attempt_key) AS history_attempts,
    avg(score) AS avg_score_last_7_days,
    avg((NOT is_correct)::INT) AS failure_rate_last_7_days,
    coalesce(sum(hints_used), 0)::BIGINT AS hints_used_last_7_days,
    avg(attempt_duration_seconds) AS avg_attempt_duration
FROM prediction_times AS anchor
LEFT JOIN fact_practice_attempt AS earlier
    ON earlier.user_key = anchor.user_key AND earlier.topic_key = anchor.topic_key
    AND attempt_time < prediction_time AND attempt_time >= prediction_time - INTERVAL 168 HOUR
GROUP BY ALL
