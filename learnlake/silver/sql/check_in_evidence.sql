SELECT sha256(concat_ws('||', 'check_in', feedback_id, taxonomy_id)) AS evidence_id,
    'check_in' AS evidence_type, feedback_time AS evidence_time, user_id, session_id, taxonomy_id, feedback_id,
    topic_confidence_score AS confidence_score, perceived_understanding_score, still_confused
FROM silver_learner_check_in_topics
JOIN named_nodes ON normalized_name = lower(trim(replace(regexp_replace(topic_id, '^topic_', ''), '_', ' '), ' '))
WHERE taxonomy_level != 'domain'
QUALIFY topic_id = min(topic_id) OVER (PARTITION BY feedback_id, taxonomy_id)
