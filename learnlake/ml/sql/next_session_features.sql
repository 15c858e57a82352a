-- The features of a session that would begin at the midnight after the latest attempt.
WITH anchors AS (
    SELECT DISTINCT user_key AS learner, topic_key AS topic,
        (SELECT (max(attempt_time)::DATE + 1)::TIMESTAMP FROM fact_practice_attempt) AS forecast_time
    FROM prediction_times
)
SELECT learner AS user_key, topic AS topic_key, * EXCLUDE (learner, topic)
FROM anchors,
LATERAL (
    SELECT avg(score) AS avg_score_last_7_days, avg((NOT is_correct)::INT) AS failure_rate_last_7_days,
        coalesce(sum(hints_used), 0)::BIGINT AS hints_used_last_7_days,
        avg(attempt_duration_seconds) AS avg_attempt_duration
    FROM fact_practice_attempt
    WHERE user_key = learner AND topic_key = topic AND attempt_time >= forecast_time - INTERVAL 168 HOUR
), LATERAL (
    SELECT avg(confidence_score) AS confidence_after_avg, avg(still_confused::INT) AS still_confused_rate
    FROM fact_learning_feedback
    WHERE user_key = learner AND feedback_stage = 'after_practice' AND feedback_time < forecast_time
), LATERAL (
    SELECT sum(round(illusion_gap_score * 10000)) / (10000 * nullif(count(illusion_gap_score), 0)) AS illusion_gap_score
    FROM agg_illusion_of_learning
    WHERE user_key = learner AND topic_key = topic
), LATERAL (
    SELECT coalesce(max(repeated_mistake_count), 0) AS repeated_mistake_count
    FROM fact_learner_concept_state
    WHERE user_key = learner AND topic_key = topic AND valid_from < forecast_time
), LATERAL (
    SELECT avg(extraction_confidence) AS extraction_confidence_avg, avg(reliability_score) AS reliability_score_avg
    FROM fact_ai_insight_validation
    WHERE user_key = learner AND topic_key = topic AND validation_time < forecast_time
)
