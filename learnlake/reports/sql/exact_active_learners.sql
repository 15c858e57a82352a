-- The true counts behind the estimates of active learners.
WITH activity AS (
    SELECT event_time::DATE AS date, user_id, session_id
    FROM parsed_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT date, count(*) AS event_rows, count(DISTINCT user_id) AS learners, count(DISTINCT session_id) AS sessions,
    (SELECT count(DISTINCT recent.user_id) FROM activity AS recent
     WHERE recent.date BETWEEN activity.date - 6 AND activity.date) AS learners_7_days
FROM activity
GROUP BY date
