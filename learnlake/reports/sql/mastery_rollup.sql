WITH RECURSIVE lineage AS (
    SELECT topic_key AS descendant, topic_key AS ancestor, 0 AS steps FROM dim_topic
    UNION ALL
    SELECT descendant, parent_topic_key, steps + 1
    FROM lineage JOIN dim_topic ON topic_key = ancestor
    WHERE parent_topic_key IS NOT NULL
), roots AS (
    SELECT descendant AS topic_key, arg_max(ancestor, steps) AS root_topic_key, max(steps) AS depth
    FROM lineage GROUP BY ALL
), subtrees AS (
    SELECT ancestor AS topic_key, count(DISTINCT descendant) AS subtree_nodes, count(mastery_score) AS state_rows,
        count(DISTINCT user_key) AS learner_count,
        sum(round(mastery_score * 10000)) / (10000 * count(mastery_score)) AS mean_mastery
    FROM lineage
    LEFT JOIN fact_learner_concept_state AS state ON state.topic_key = descendant AND mastery_score IS NOT NULL
    GROUP BY ancestor
)
SELECT topic_key, taxonomy_level, root_topic_key, depth, subtree_nodes, state_rows, learner_count, mean_mastery
FROM dim_topic
JOIN roots USING (topic_key)
JOIN subtrees USING (topic_key)
