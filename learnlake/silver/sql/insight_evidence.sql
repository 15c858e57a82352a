WITH matches AS (
    SELECT insight.*, taxonomy_id
    FROM silver_ai_extracted_insights AS insight
    JOIN classified_concepts AS classified USING (insight_id)
    JOIN named_nodes ON normalized_name = classified.normalized_concept_name AND taxonomy_level != 'domain'
)
SELECT sha256(concat_ws('||', 'validated_insight', validation_id, taxonomy_id)) AS evidence_id,
    'validated_insight' AS evidence_type, validation_time AS evidence_time, matches.user_id, matches.session_id,
    taxonomy_id, event_id, insight_id, validation_id, extraction_confidence, semantic_match_score, reliability_score,
    contradiction_flag
FROM matches
JOIN silver_validated_learning_insights USING (insight_id)
UNION ALL BY NAME
SELECT sha256(concat_ws('||', 'ai_insight', insight_id, taxonomy_id)) AS evidence_id,
    'ai_insight' AS evidence_type, extracted_at AS evidence_time, user_id, session_id, taxonomy_id, event_id,
    insight_id, extraction_confidence
FROM matches
