-- The key and learner of every Silver row.
SELECT 'learner_profiles' AS table_name, 'user_id_profile_updated_at' AS key_name,
    user_id || '/' || profile_updated_at AS grain, user_id FROM silver_learner_profiles
UNION ALL SELECT 'question_bank', 'question_id_question_version', question_id || '/' || question_version, NULL
    FROM silver_question_bank
UNION ALL SELECT 'reference_materials', 'reference_id', reference_id, NULL FROM silver_reference_materials
UNION ALL SELECT 'learning_events', 'event_id', event_id, user_id FROM silver_learning_events
UNION ALL SELECT 'practice_attempts', 'attempt_id', attempt_id, user_id FROM silver_practice_attempts
UNION ALL SELECT 'pre_practice_feedback', 'feedback_id', feedback_id, user_id FROM silver_pre_practice_feedback
UNION ALL SELECT 'post_practice_feedback', 'feedback_id', feedback_id, user_id FROM silver_post_practice_feedback
UNION ALL SELECT 'learner_check_in', 'feedback_id', feedback_id, user_id FROM silver_learner_check_in
UNION ALL SELECT 'learner_check_in_topics', 'feedback_id_topic_id', feedback_id || '/' || topic_id, user_id
    FROM silver_learner_check_in_topics
UNION ALL SELECT 'ai_extracted_insights', 'insight_id', insight_id, user_id FROM silver_ai_extracted_insights
UNION ALL SELECT 'validated_learning_insights', 'insight_id', insight_id, user_id
    FROM silver_validated_learning_insights
UNION ALL SELECT 'content_taxonomy', 'taxonomy_id', taxonomy_id, NULL FROM silver_content_taxonomy
UNION ALL SELECT 'learner_concept_evidence', 'evidence_id', evidence_id, user_id FROM evidence_ledger
