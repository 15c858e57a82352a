SELECT 'dim_learner' AS table_name, count(*) AS row_count, coalesce(max(user_key), 0) AS max_key,
    count(*) FILTER (is_current) AS current_rows
FROM dim_learner
UNION ALL SELECT 'dim_topic', count(*), coalesce(max(topic_key), 0), count(*) FROM dim_topic
UNION ALL SELECT 'dim_reference_source', count(*), coalesce(max(reference_key), 0), count(*) FROM dim_reference_source
UNION ALL SELECT 'dim_content_type', 6, 6, 6
