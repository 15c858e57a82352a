SELECT table_name, count(*) AS row_count, count(DISTINCT user_key) AS learner_count,
    min(date) AS first_date, max(date) AS last_date
FROM gold_keys
WHERE table_name LIKE 'agg%' OR table_name LIKE 'ml%'
GROUP BY ALL
