SELECT table_name, count(*) AS row_count, nullif(count(DISTINCT user_id), 0) AS learner_count
FROM silver_keys
GROUP BY ALL
