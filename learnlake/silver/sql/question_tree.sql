WITH memberships AS (
    SELECT domain_node AS taxonomy_id, 'domain' AS taxonomy_level, domain, normalized_domain, created_at, is_active
    FROM question_paths
    UNION ALL BY NAME
    SELECT topic_node AS taxonomy_id, 'topic' AS taxonomy_level, domain_node AS parent_taxonomy_id,
        domain, normalized_domain, topic, normalized_topic, created_at, is_active
    FROM question_paths
    UNION ALL BY NAME
    SELECT subtopic_node AS taxonomy_id, 'subtopic' AS taxonomy_level, topic_node AS parent_taxonomy_id,
        domain, normalized_domain, topic, normalized_topic, subtopic, normalized_subtopic, created_at, is_active
    FROM question_paths
)
SELECT taxonomy_id, taxonomy_level, parent_taxonomy_id,
    min(domain) AS domain, min(topic) AS topic, min(subtopic) AS subtopic,
    normalized_domain, normalized_topic, normalized_subtopic,
    min(created_at) AS first_detected_at, max(created_at) AS last_detected_at, bool_or(is_active) AS is_active
FROM memberships
GROUP BY ALL
