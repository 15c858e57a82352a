WITH attempt_days AS (
    SELECT user_key, topic_key, attempt_time::DATE AS date,
        count(*) FILTER (NOT is_correct) / count(*) AS failure_rate,
        avg(score) AS avg_score, avg(hints_used) AS avg_hints_used
    FROM fact_practice_attempt GROUP BY ALL
), feedback_days AS (
    SELECT user_key, topic_key, feedback_time::DATE AS date, avg(confidence_score) / 10 AS rated
    FROM fact_learning_feedback GROUP BY ALL
), signs AS (
    SELECT user_key, topic_key, date, failure_rate, avg_score, avg_hints_used,
        coalesce(repeated_mistake_count, 0) AS repeated_mistake_count,
        coalesce(rated, confidence_score) AS avg_confidence_score,
        difficulty_score
    FROM attempt_days
    FULL JOIN feedback_days USING (user_key, topic_key, date)
    FULL JOIN (SELECT *, valid_from::DATE AS date FROM fact_learner_concept_state) USING (user_key, topic_key, date)
    WHERE topic_key IS NOT NULL
), weighed AS (
    SELECT *, round(
        list_sum([4 * failure_rate, 3 * difficulty_score, 2 * (1 - avg_score), 1 - avg_confidence_score])
        / list_sum([4 + 0 * failure_rate, 3 + 0 * difficulty_score, 2 + 0 * avg_score, 1 + 0 * avg_confidence_score]),
        9) AS weakness
    FROM signs
)
SELECT * EXCLUDE (weakness),
    if(weakness IS NULL, NULL, row_number() OVER (
        PARTITION BY user_key, date ORDER BY weakness DESC NULLS LAST, topic_key))::INT AS weakness_rank
FROM weighed
