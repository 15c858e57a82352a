SELECT user_key, topic_key, session_id, min(attempt_time) AS prediction_time
FROM fact_practice_attempt
WHERE topic_key IS NOT NULL
GROUP BY ALL
