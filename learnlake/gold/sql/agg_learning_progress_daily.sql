WITH attempt_days AS (
    SELECT user_key, attempt_time::DATE AS date, avg(score) AS avg_practice_score, count(*) AS n_attempts,
        count(*) FILTER (is_correct) AS n_correct, count(*) FILTER (hints_used > 0) / count(*) AS hint_usage_rate
    FROM fact_practice_attempt GROUP BY ALL
), state_days AS (
    SELECT user_key, valid_from::DATE AS date,
        sum(round(mastery_score * 10000)) / (10000 * count(mastery_score)) AS avg_mastery_score
    FROM fact_learner_concept_state GROUP BY ALL
), feedback_days AS (
    SELECT user_key, feedback_time::DATE AS date, avg(still_confused::INT) AS still_confused_rate
    FROM fact_learning_feedback WHERE still_confused IS NOT NULL GROUP BY ALL
)
SELECT user_key, date, avg_mastery_score, avg_practice_score, coalesce(n_attempts, 0) AS total_attempts,
    coalesce(n_correct, 0) AS successful_attempts, hint_usage_rate, still_confused_rate
FROM attempt_days
FULL JOIN state_days USING (user_key, date)
FULL JOIN feedback_days USING (user_key, date)
