-- Each insight and validation with its required values and a map from rule to failure.
SELECT 'silver.ai_extracted_insights' AS source_table, insight_id AS record_id,
    [insight_id, event_id, user_id, extracted_at::VARCHAR, dynamic_concept_name, extraction_confidence::VARCHAR,
     processing_model, validation_status, ai_attributes] AS required, MAP {
    'invalid_extraction_confidence': coalesce(extraction_confidence, -1) NOT BETWEEN 0 AND 1,
    'invalid_validation_status': coalesce(validation_status, '') NOT IN ('pending', 'validated', 'flagged', 'rejected'),
    'missing_or_wrong_source_event_fk': event_id NOT IN (SELECT event_id FROM silver_learning_events),
    'duplicate_event_id_dynamic_concept_name':
        count(dynamic_concept_name) OVER (PARTITION BY event_id, dynamic_concept_name) > 1
} AS verdicts
FROM silver_ai_extracted_insights
UNION ALL
SELECT 'silver.validated_learning_insights', validation_id,
    [validation_id, insight_id, reference_id, validation_time::VARCHAR, semantic_match_score::VARCHAR,
     reliability_score::VARCHAR, contradiction_flag::VARCHAR, validation_status], MAP {
    'invalid_semantic_match_score': coalesce(semantic_match_score, -1) NOT BETWEEN 0 AND 1,
    'invalid_reliability_score': coalesce(reliability_score, -1) NOT BETWEEN 0 AND 1,
    'null_contradiction_flag': contradiction_flag IS NULL,
    'invalid_validation_status':
        coalesce(validation_status, '') NOT IN ('validated', 'weak_match', 'no_reference', 'contradiction'),
    'missing_insight_fk': insight_id NOT IN (SELECT insight_id FROM silver_ai_extracted_insights),
    'missing_reference_fk': reference_id NOT IN (SELECT reference_id FROM silver_reference_materials)
}
FROM silver_validated_learning_insights
