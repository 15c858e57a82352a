SELECT user_id, question_id, count(*) AS attempt_count, count(*) FILTER (NOT is_correct) AS mistake_count,
    min(attempt_time) FILTER (NOT is_correct) AS first_mistake_time,
    max(attempt_time) FILTER (NOT is_correct) AS last_mistake_time,
    last(is_correct ORDER BY attempt_number) AS is_overcome
FROM silver_practice_attempts
WHERE 'practice_attempts/' || attempt_id NOT IN (FROM distrusted)
GROUP BY user_id, question_id
HAVING mistake_count > 1
