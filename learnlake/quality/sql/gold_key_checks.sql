SELECT 'grain' AS rule_group, table_name, 'duplicate_grain_rows' AS rule_name,
    count(*) AS total_rows, count(*) - count(DISTINCT grain) AS failed_rows
FROM gold_keys GROUP BY table_name
UNION ALL
SELECT 'required_keys', table_name, 'missing_required_keys', count(*), count(*) FILTER (grain IS NULL OR lacks_link)
FROM gold_keys GROUP BY table_name
UNION ALL
SELECT 'foreign_keys', table_name, 'user_key_to_dim_learner', count(DISTINCT user_key),
    count(DISTINCT user_key) FILTER (user_key NOT IN (SELECT user_key FROM dim_learner))
FROM gold_keys WHERE table_name NOT LIKE 'dim%' GROUP BY table_name
UNION ALL
SELECT 'foreign_keys', table_name, 'topic_key_to_dim_topic', count(DISTINCT topic_key),
    count(DISTINCT topic_key) FILTER (topic_key NOT IN (SELECT topic_key FROM dim_topic))
FROM gold_keys
WHERE table_name IN (
    'fact_practice_attempt', 'fact_ai_insight_validation', 'fact_learner_concept_state',
    'agg_concept_weakness_daily', 'agg_illusion_of_learning', 'ml_learning_difficulty_features')
GROUP BY table_name
UNION ALL
SELECT 'foreign_keys', table_name, 'reference_key_to_dim_reference_source', count(DISTINCT reference_key),
    count(DISTINCT reference_key) FILTER (reference_key NOT IN (SELECT reference_key FROM dim_reference_source))
FROM gold_keys WHERE table_name = 'fact_ai_insight_validation' GROUP BY table_name
