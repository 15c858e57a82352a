WITH concepts AS (
    SELECT topic_key, coalesce(topic_name, 'Topic ' || topic_key) AS concept,
        sum(round(mastery_score * 10000)) / (10000 * count(mastery_score)) AS mastery_score,
        count(DISTINCT user_key) AS learner_count
    FROM fact_learner_concept_state
    JOIN dim_topic USING (topic_key)
    WHERE mastery_score IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(mastery_score, 9), concept, topic_key))::INT AS list_position, *
FROM concepts
QUALIFY list_position <= 8
