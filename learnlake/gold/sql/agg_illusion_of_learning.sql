WITH results AS (
    SELECT user_key, session_id, practice_id, topic_key, avg(score) AS practice_score
    FROM fact_practice_attempt WHERE topic_key IS NOT NULL GROUP BY ALL
), combinations AS (
    SELECT user_key, results.topic_key, session_id, pre.confidence_score AS confidence_before, practice_score,
        post.confidence_score AS confidence_after,
        (pre.confidence_score / 10 - practice_score)::DECIMAL(18, 13) AS gap
    FROM results
    JOIN fact_learning_feedback AS pre USING (user_key, session_id, practice_id)
    JOIN fact_learning_feedback AS post USING (user_key, session_id, practice_id)
    WHERE pre.feedback_stage = 'before_practice' AND post.feedback_stage = 'after_practice'
)
SELECT * EXCLUDE (gap), confidence_before - confidence_after AS confidence_drop,
    round(gap, 4)::DOUBLE AS illusion_gap_score, round(gap, 4) >= 0.3 AS illusion_flag
FROM combinations
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_key, topic_key, session_id ORDER BY gap DESC, confidence_before DESC, confidence_after)
