WITH described AS (
    SELECT insight_id,
        lower(trim(regexp_replace(insight.dynamic_concept_name, '[[:space:]]+', ' ', 'g'), ' ')) AS concept,
        domain, topic, title
    FROM silver_ai_extracted_insights AS insight
    LEFT JOIN silver_validated_learning_insights USING (insight_id)
    LEFT JOIN silver_reference_materials USING (reference_id)
), matched AS (
    SELECT *,
        (SELECT min(taxonomy_id) FROM question_tree
         WHERE taxonomy_level = 'topic' AND normalized_topic = concept) AS as_topic,
        (SELECT min(taxonomy_id) FROM question_tree WHERE normalized_subtopic = concept) AS as_subtopic
    FROM described
)
SELECT insight_id, concept AS normalized_concept_name, domain, topic, title AS matched_reference_title,
    CASE WHEN as_topic IS NOT NULL THEN 'use_existing_topic'
         WHEN as_subtopic IS NOT NULL THEN 'use_existing_subtopic'
         ELSE 'new_concept_candidate' END AS taxonomy_action,
    coalesce(as_topic, as_subtopic) AS matched_taxonomy_id
FROM matched
