WITH event_days AS (
    SELECT user_key, event_date AS date, count(*) AS n_events FROM fact_learning_interaction GROUP BY ALL
), session_days AS (
    SELECT user_key, session_start_time::DATE AS date, count(*) AS n_sessions FROM fact_learning_session GROUP BY ALL
), attempt_days AS (
    SELECT user_key, attempt_time::DATE AS date, count(DISTINCT topic_key) AS n_topics
    FROM fact_practice_attempt GROUP BY ALL
), feedback_days AS (
    SELECT user_key, feedback_time::DATE AS date,
        avg(motivation_score) FILTER (feedback_stage = 'general_check_in') AS avg_motivation_score,
        avg(stress_score) FILTER (feedback_stage = 'general_check_in') AS avg_stress_score,
        avg(perceived_understanding_score) FILTER (feedback_stage = 'general_check_in') AS avg_understanding
    FROM fact_learning_feedback GROUP BY ALL
), validation_days AS (
    SELECT user_key, validation_time::DATE AS date,
        sum(round(reliability_score * 10000)) / (10000 * count(reliability_score)) AS avg_reliability_score
    FROM fact_ai_insight_validation GROUP BY ALL
), state_days AS (
    SELECT user_key, valid_from::DATE AS date,
        count(*) FILTER (mastery_score < 0.6) AS n_weak,
        count(*) FILTER (struggle_risk_score >= 0.6) AS n_at_risk,
        sum(repeated_mistake_count)::BIGINT AS n_mistakes,
        sum(round(mastery_score * 10000)) / (10000 * count(mastery_score)) AS avg_mastery_score
    FROM fact_learner_concept_state GROUP BY ALL
)
SELECT user_key, date,
    coalesce(n_sessions, 0) AS total_sessions,
    coalesce(n_events, 0) AS total_learning_events,
    coalesce(n_topics, 0) AS topics_practiced,
    coalesce(n_weak, 0) AS weak_topics_count,
    coalesce(n_mistakes, 0) AS repeated_mistakes_count,
    avg_mastery_score,
    coalesce(n_at_risk, 0) AS at_risk_topics_count,
    avg_reliability_score, avg_motivation_score, avg_stress_score,
    avg_understanding AS avg_self_reported_understanding
FROM event_days
FULL JOIN session_days USING (user_key, date)
FULL JOIN feedback_days USING (user_key, date)
FULL JOIN validation_days USING (user_key, date)
FULL JOIN state_days USING (user_key, date)
LEFT JOIN attempt_days USING (user_key, date)
