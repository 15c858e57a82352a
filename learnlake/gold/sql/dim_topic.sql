WITH keyed AS (
    SELECT row_number() OVER (ORDER BY taxonomy_id) AS topic_key, *
    FROM named_nodes
    WHERE is_active AND validation_status IN ('approved', 'pending')
        AND 'content_taxonomy/' || taxonomy_id NOT IN (FROM distrusted)
)
SELECT topic_key, taxonomy_id,
    taxonomy_level || coalesce('_' || replace(normalized_name, ' ', '_'), '') AS topic_id,
    own_name AS topic_name, normalized_name AS normalized_topic_name, domain,
    (SELECT parent.topic_key FROM keyed AS parent WHERE parent.taxonomy_id = node.parent_taxonomy_id)
        AS parent_topic_key,
    taxonomy_level, first_detected_at, validation_status, is_active
FROM keyed AS node
