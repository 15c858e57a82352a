-- Each node and evidence row with its required values and a map from rule to failure.
SELECT 'silver.content_taxonomy' AS source_table, node.taxonomy_id AS record_id,
    [node.taxonomy_id, 'domain ' || node.domain || node.normalized_domain, node.taxonomy_level, node.source_type,
     node.first_detected_at::VARCHAR, node.last_detected_at::VARCHAR, node.validation_status,
     node.is_active::VARCHAR, node.taxonomy_hash] AS required, MAP {
    'duplicate_taxonomy_hash': count(*) OVER (PARTITION BY node.taxonomy_hash) > 1,
    'invalid_taxonomy_level': coalesce(node.taxonomy_level, '') NOT IN ('domain', 'topic', 'subtopic', 'concept'),
    'invalid_validation_status':
        coalesce(node.validation_status, '') NOT IN ('approved', 'pending', 'flagged', 'rejected'),
    'missing_parent': node.parent_taxonomy_id IS NOT NULL AND parent.taxonomy_id IS NULL,
    'invalid_parent_level': (node.taxonomy_level = 'domain') != (node.parent_taxonomy_id IS NULL)
        OR parent.taxonomy_level || '/' || node.taxonomy_level
            NOT IN ('domain/topic', 'topic/subtopic', 'subtopic/concept', 'topic/concept')
} AS verdicts
FROM silver_content_taxonomy AS node
LEFT JOIN silver_content_taxonomy AS parent ON parent.taxonomy_id = node.parent_taxonomy_id
UNION ALL
SELECT 'silver.learner_concept_evidence', evidence_id,
    [evidence_id, user_id, taxonomy_id, evidence_type, evidence_time::VARCHAR, source_table], MAP {
    'invalid_evidence_type': coalesce(evidence_type, '') NOT IN (
        'practice_attempt', 'ai_insight', 'validated_insight', 'pre_feedback', 'post_feedback', 'check_in'),
    'missing_taxonomy_fk': taxonomy_id NOT IN (SELECT taxonomy_id FROM silver_content_taxonomy),
    'missing_required_fields_by_evidence_type': CASE evidence_type
        WHEN 'practice_attempt' THEN attempt_id || event_id || is_correct || score || hints_used
            || attempt_duration_seconds || attempt_number
        WHEN 'ai_insight' THEN insight_id || event_id || extraction_confidence
        WHEN 'validated_insight' THEN validation_id || insight_id || event_id || extraction_confidence
            || semantic_match_score || reliability_score || contradiction_flag
        WHEN 'pre_feedback'
            THEN feedback_id || confidence_score || perceived_understanding_score || perceived_difficulty_score
        WHEN 'post_feedback' THEN feedback_id || confidence_score || perceived_understanding_score
            || perceived_difficulty_score || still_confused
        WHEN 'check_in' THEN feedback_id || confidence_score || perceived_understanding_score || still_confused
        END IS NULL,
    'invalid_numeric_ranges':
        least(score, extraction_confidence, semantic_match_score, reliability_score) < 0
        OR greatest(score, extraction_confidence, semantic_match_score, reliability_score) > 1
        OR least(confidence_score, perceived_understanding_score, perceived_difficulty_score, attempt_number) < 1
        OR greatest(confidence_score, perceived_understanding_score, perceived_difficulty_score) > 10
        OR least(hints_used, attempt_duration_seconds) < 0
}
FROM evidence_ledger
