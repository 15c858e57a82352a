WITH validated AS (
    SELECT anchor.user_key, anchor.topic_key, anchor.session_id,
        avg(extraction_confidence) AS extraction_confidence_avg,
        sum(round(reliability_score * 10000)) / (10000 * count(reliability_score)) AS reliability_score_avg
    FROM prediction_times AS anchor
    JOIN fact_ai_insight_validation USING (user_key, topic_key)
    WHERE validation_time < prediction_time
    GROUP BY ALL
), gaps AS (
    SELECT anchor.user_key, anchor.topic_key, anchor.session_id,
        sum(round(illusion_gap_score * 10000)) / (10000 * count(illusion_gap_score)) AS mean_gap
    FROM prediction_times AS anchor
    JOIN (FROM agg_illusion_of_learning JOIN prediction_times USING (user_key, topic_key, session_id)) AS other
        USING (user_key, topic_key)
    WHERE other.session_id != anchor.session_id AND other.prediction_time < anchor.prediction_time
    GROUP BY ALL
)
SELECT user_key, topic_key, session_id,
    avg_score_last_7_days, failure_rate_last_7_days, hints_used_last_7_days, avg_attempt_duration,
    confidence_before_avg, confidence_after_avg, still_confused_rate,
    if(abs(mean_gap) < 1e-9, 0, mean_gap) AS illusion_gap_score,
    if(valid_from < prediction_time, repeated_mistake_count, 0) AS repeated_mistake_count,
    extraction_confidence_avg, reliability_score_avg,
    NULL::DOUBLE AS overall_motivation_avg,
    NULL::DOUBLE AS overall_stress_avg,
    NULL::DOUBLE AS topic_self_reported_understanding_avg,
    confidence_before_avg AS topic_confidence_avg
FROM trailing_week_history
JOIN prior_feedback_history USING (user_key, topic_key, session_id, prediction_time)
LEFT JOIN validated USING (user_key, topic_key, session_id)
LEFT JOIN gaps USING (user_key, topic_key, session_id)
LEFT JOIN fact_learner_concept_state USING (user_key, topic_key)
