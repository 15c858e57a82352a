-- Every node with its name at its own level.
SELECT *,
    CASE taxonomy_level WHEN 'domain' THEN domain WHEN 'topic' THEN topic WHEN 'subtopic' THEN subtopic
        ELSE concept_name END AS own_name,
    CASE taxonomy_level WHEN 'domain' THEN normalized_domain WHEN 'topic' THEN normalized_topic
        WHEN 'subtopic' THEN normalized_subtopic ELSE normalized_concept_name END AS normalized_name
FROM silver_content_taxonomy
