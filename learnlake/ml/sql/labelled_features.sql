-- The training history without its creation times.
SELECT features.*, avg(score) AS session_avg_score, (avg(score) <= 0.5)::DOUBLE AS struggle_label
FROM difficulty_features AS features
JOIN fact_practice_attempt USING (user_key, topic_key, session_id)
GROUP BY ALL
