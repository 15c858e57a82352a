SELECT table_name, count(*) AS row_count, count(DISTINCT user_key) AS learner_count,
    count(DISTINCT topic_key) AS topic_count
FROM gold_keys
WHERE table_name LIKE 'fact%'
GROUP BY ALL
