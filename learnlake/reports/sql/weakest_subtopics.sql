WITH learners AS (
    SELECT taxonomy_id, count(*) AS attempts, (20000 * sum(score::INT) + count(*)) // (2 * count(*)) / 10000 AS mastery
    FROM practice_evidence
    GROUP BY taxonomy_id, user_id
), subtopics AS (
    SELECT taxonomy_id, normalized_topic, normalized_subtopic, count(*) AS learner_count,
        sum(attempts)::BIGINT AS attempt_count, sum(round(mastery * 10000)) / (10000 * count(mastery)) AS mean_mastery,
        count(*) FILTER (mastery < 0.6) AS weak_learners
    FROM learners
    JOIN question_tree USING (taxonomy_id)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY round(mean_mastery, 9), normalized_subtopic, taxonomy_id))::INT AS weakness_rank
FROM subtopics
