WITH candidates AS (
    SELECT classified.*, insight.dynamic_concept_name, extracted_at, validation.validation_status,
        lower(trim(regexp_replace(domain, '[[:space:]]+', ' ', 'g'), ' ')) AS own_domain,
        lower(trim(regexp_replace(topic, '[[:space:]]+', ' ', 'g'), ' ')) AS own_topic
    FROM classified_concepts AS classified
    JOIN silver_ai_extracted_insights AS insight USING (insight_id)
    LEFT JOIN silver_validated_learning_insights AS validation USING (insight_id)
    WHERE taxonomy_action = 'new_concept_candidate'
), placed AS (
    SELECT *, coalesce(
        (SELECT min(taxonomy_id) FROM question_tree
         WHERE normalized_domain = own_domain AND normalized_topic = own_topic
             AND contains(lower(matched_reference_title), normalized_subtopic)),
        (SELECT min(taxonomy_id) FROM question_tree
         WHERE normalized_domain = own_domain AND normalized_topic = own_topic AND taxonomy_level = 'topic')
    ) AS parent
    FROM candidates
), nodes AS (
    SELECT *, 'question_bank' AS source_type, 'approved' AS validation_status FROM question_tree
    UNION ALL BY NAME
    SELECT sha256(concat_ws('||', 'concept', own_domain, own_topic, normalized_concept_name)) AS taxonomy_id,
        min(domain) AS domain, min(topic) AS topic, min(dynamic_concept_name) AS concept_name,
        min(own_domain) AS normalized_domain, min(own_topic) AS normalized_topic,
        min(normalized_concept_name) AS normalized_concept_name,
        'concept' AS taxonomy_level, min(parent) AS parent_taxonomy_id, 'ai_extraction' AS source_type,
        min(extracted_at) AS first_detected_at, max(extracted_at) AS last_detected_at,
        if(bool_or(validation_status = 'validated'), 'approved', 'pending') AS validation_status, true AS is_active
    FROM placed
    GROUP BY 1
)
SELECT taxonomy_id, domain, topic, subtopic, concept_name,
    normalized_domain, normalized_topic, normalized_subtopic, normalized_concept_name,
    taxonomy_level, parent_taxonomy_id, source_type, first_detected_at, last_detected_at, validation_status,
    is_active, taxonomy_id AS taxonomy_hash
FROM nodes
