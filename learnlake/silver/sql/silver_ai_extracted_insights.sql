SELECT DISTINCT sha256(concat_ws('||', event_id, concept)) AS insight_id,
    event_id, user_id, session_id,
    ingestion_time AS extracted_at,
    trim(concept, ' ') AS dynamic_concept_name,
    1::DOUBLE AS extraction_confidence,
    trim(payload ->> 'processing_model', ' ') AS processing_model,
    'pending' AS validation_status,
    raw_payload AS ai_attributes
FROM (SELECT *, unnest(json_extract_string(payload, '$.detected_concepts[*]')) AS concept FROM admitted_events)
WHERE event_type = 'ai_learning_interaction'
