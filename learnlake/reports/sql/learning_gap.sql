WITH gaps AS (
    SELECT user_key, topic_key, session_id, coalesce(topic_name, 'Topic ' || topic_key) AS concept,
        confidence_before, practice_score, confidence_after, illusion_gap_score,
        CASE WHEN illusion_gap_score >= 0.3 THEN 'High' WHEN illusion_gap_score >= 0.15 THEN 'Medium'
            ELSE 'Low' END AS gap_level
    FROM agg_illusion_of_learning
    JOIN dim_topic USING (topic_key)
)
SELECT (row_number() OVER (ORDER BY illusion_gap_score DESC, concept, user_key, topic_key, session_id))::INT
    AS list_position, *
FROM gaps
QUALIFY list_position <= 8
