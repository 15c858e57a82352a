SELECT sha256(concat_ws('||', validation_id, insight_id, reference_id)) AS validation_key,
    validation_id, insight_id, event_id, user_key, session_id, topic_key, reference_key, dynamic_concept_name,
    extracted_at, validation_time, extraction_confidence, semantic_match_score, reliability_score, contradiction_flag,
    validation_status, 1 AS match_rank
FROM silver_validated_learning_insights
JOIN (SELECT insight_id, event_id, extracted_at, extraction_confidence FROM silver_ai_extracted_insights)
    USING (insight_id)
JOIN current_learners USING (user_id)
LEFT JOIN dim_reference_source USING (reference_id)
LEFT JOIN topic_keys_by_name
    ON normalized_topic_name = lower(trim(regexp_replace(dynamic_concept_name, '[[:space:]]+', ' ', 'g'), ' '))
WHERE 'validated_learning_insights/' || validation_id NOT IN (FROM distrusted)
    AND 'ai_extracted_insights/' || insight_id NOT IN (FROM distrusted)
