-- Each profile, question and passage with its required values and a map from rule to failure.
SELECT 'silver.learner_profiles' AS source_table, user_id || '||' || profile_updated_at AS record_id,
    [user_id, registration_date::VARCHAR, profile_updated_at::VARCHAR, ingestion_time::VARCHAR] AS required, MAP {
    'registration_after_profile_update': registration_date > profile_updated_at::DATE,
    'ingestion_before_profile_update': ingestion_time < profile_updated_at,
    'invalid_current_profile_count_per_user': count(*) FILTER (is_current) OVER (PARTITION BY user_id) != 1
} AS verdicts
FROM silver_learner_profiles
UNION ALL
SELECT 'silver.question_bank', question_id || '||' || question_version,
    [question_id, question_version::VARCHAR, question_text, option_a_text, option_b_text, option_c_text, option_d_text,
     correct_option_letter, difficulty_level::VARCHAR, validation_status, content_hash], MAP {
    'invalid_question_version': coalesce(question_version, 0) <= 0,
    'invalid_correct_option': coalesce(correct_option_letter, '') NOT IN ('A', 'B', 'C', 'D'),
    'invalid_difficulty_level': coalesce(difficulty_level, 0) NOT BETWEEN 1 AND 5,
    'invalid_validation_status': coalesce(validation_status, '') NOT IN ('pending', 'approved', 'rejected', 'flagged'),
    'duplicate_content_hash': count(content_hash) OVER (PARTITION BY content_hash) > 1
}
FROM silver_question_bank
UNION ALL
SELECT 'silver.reference_materials', reference_id,
    [reference_id, source_type, title, content_text, content_hash, import_time::VARCHAR, ingestion_time::VARCHAR], MAP {
    'invalid_reliability_level': coalesce(reliability_level, '') NOT IN ('official', 'approved', 'external'),
    'ingestion_before_import_time': ingestion_time < import_time,
    'duplicate_content_hash': count(content_hash) OVER (PARTITION BY content_hash) > 1
}
FROM silver_reference_materials
