-- One row per raw row and rule, saying whether the row fails it.
WITH judged AS (
    SELECT 'bronze.learner_profiles' AS source_table, record_id, profile_updated_at AS record_time, ingestion_time,
        raw_payload, to_json(raw)::VARCHAR AS whole_row, MAP {
        'null_user_id': user_id IS NULL,
        'null_profile_updated_at': profile_updated_at IS NULL,
        'null_ingestion_time': ingestion_time IS NULL,
        'null_source_system': source_system IS NULL,
        'empty_raw_payload': coalesce(trim(raw_payload, ' '), '') = '',
        'invalid_json_raw_payload': payload IS NULL,
        'invalid_timestamp_order_ingestion_vs_profile_updated_at': ingestion_time < profile_updated_at,
        'duplicate_business_key_user_id_profile_updated_at':
            count(*) OVER (PARTITION BY user_id, profile_updated_at) > 1
    } AS verdicts
    FROM parsed_profiles AS raw
    UNION ALL
    SELECT 'bronze.question_bank', record_id, created_at, ingestion_time, raw_payload, to_json(raw), MAP {
        'null_question_id': question_id IS NULL,
        'null_question_version': question_version IS NULL,
        'null_source_system': source_system IS NULL,
        'null_created_at': created_at IS NULL,
        'null_ingestion_time': ingestion_time IS NULL,
        'empty_raw_payload': coalesce(trim(raw_payload, ' '), '') = '',
        'invalid_json_raw_payload': payload IS NULL,
        'invalid_timestamp_order_ingestion_vs_created_at': ingestion_time < created_at,
        'duplicate_business_key_question_id_question_version':
            count(*) OVER (PARTITION BY question_id, question_version) > 1,
        'invalid_question_version': question_version < 1,
        'invalid_correct_option': coalesce(payload ->> 'correct_option_letter', '') NOT IN ('A', 'B', 'C', 'D'),
        'missing_question_text': coalesce(trim(payload ->> 'question_text', ' '), '') = '',
        'missing_all_four_options': (payload ->> 'option_a_text') || (payload ->> 'option_b_text')
            || (payload ->> 'option_c_text') || (payload ->> 'option_d_text') IS NULL,
        'question_difficulty_outside_1_5': coalesce((payload ->> 'difficulty_level')::INT, 0) NOT BETWEEN 1 AND 5
    }
    FROM parsed_questions AS raw
    UNION ALL
    SELECT 'bronze.reference_materials', record_id, import_time, ingestion_time, raw_payload, to_json(raw), MAP {
        'null_reference_id': reference_id IS NULL,
        'null_batch_id': batch_id IS NULL,
        'null_source_type': source_type IS NULL,
        'null_source_name': source_name IS NULL,
        'null_file_name': file_name IS NULL,
        'null_import_time': import_time IS NULL,
        'null_ingestion_time': ingestion_time IS NULL,
        'empty_raw_payload': coalesce(trim(raw_payload, ' '), '') = '',
        'invalid_json_raw_payload': payload IS NULL,
        'invalid_timestamp_order_ingestion_vs_import_time': ingestion_time < import_time,
        'duplicate_reference_id': count(*) OVER (PARTITION BY reference_id) > 1,
        'empty_content_text': coalesce(trim(payload ->> 'content_text', ' '), '') = '',
        'empty_title': coalesce(trim(payload ->> 'title', ' '), '') = ''
    }
    FROM parsed_references AS raw
    UNION ALL
    SELECT 'bronze.learning_events', record_id, event_time, ingestion_time, raw_payload, to_json(raw), MAP {
        'null_event_id': event_id IS NULL,
        'null_user_id': user_id IS NULL,
        'null_session_id': session_id IS NULL,
        'null_event_type': event_type IS NULL,
        'null_event_time': event_time IS NULL,
        'null_ingestion_time': ingestion_time IS NULL,
        'null_source_system': source_system IS NULL,
        'empty_raw_payload': coalesce(trim(raw_payload, ' '), '') = '',
        'invalid_json_raw_payload': payload IS NULL,
        'invalid_timestamp_order_ingestion_vs_event_time': ingestion_time < event_time,
        'duplicate_event_id': count(*) OVER (PARTITION BY event_id) > 1,
        'invalid_event_type': event_type NOT IN ('ai_learning_interaction', 'practice_submitted'),
        'source_system_mismatch_by_event_type': source_system != CASE event_type
            WHEN 'ai_learning_interaction' THEN 'chat' WHEN 'practice_submitted' THEN 'practice_app' END
    }
    FROM parsed_events AS raw
    UNION ALL
    SELECT 'bronze.learning_feedback', record_id, feedback_time, ingestion_time, raw_payload, to_json(raw), MAP {
        'null_feedback_id': feedback_id IS NULL,
        'null_user_id': user_id IS NULL,
        'null_session_id': session_id IS NULL,
        'null_feedback_stage': feedback_stage IS NULL,
        'null_feedback_time': feedback_time IS NULL,
        'null_ingestion_time': ingestion_time IS NULL,
        'empty_raw_payload': coalesce(trim(raw_payload, ' '), '') = '',
        'invalid_json_raw_payload': payload IS NULL,
        'invalid_timestamp_order_ingestion_vs_feedback_time': ingestion_time < feedback_time,
        'duplicate_feedback_id': count(*) OVER (PARTITION BY feedback_id) > 1,
        'invalid_feedback_stage': feedback_stage NOT IN ('before_practice', 'after_practice', 'general_check_in'),
        'missing_practice_id_before_after':
            feedback_stage IN ('before_practice', 'after_practice') AND practice_id IS NULL,
        'unexpected_practice_id_general_check_in': feedback_stage = 'general_check_in' AND practice_id IS NOT NULL,
        'confidence_before_score_out_of_range': (payload ->> 'confidence_before_score')::INT NOT BETWEEN 1 AND 10,
        'confidence_after_score_out_of_range': (payload ->> 'confidence_after_score')::INT NOT BETWEEN 1 AND 10,
        'expected_difficulty_score_out_of_range': (payload ->> 'expected_difficulty_score')::INT NOT BETWEEN 1 AND 10,
        'perceived_difficulty_score_out_of_range': (payload ->> 'perceived_difficulty_score')::INT NOT BETWEEN 1 AND 10,
        'overall_confidence_score_out_of_range': (payload ->> 'overall_confidence_score')::INT NOT BETWEEN 1 AND 10,
        'overall_motivation_score_out_of_range': (payload ->> 'overall_motivation_score')::INT NOT BETWEEN 1 AND 10,
        'overall_stress_score_out_of_range': (payload ->> 'overall_stress_score')::INT NOT BETWEEN 1 AND 10
    }
    FROM parsed_feedback AS raw
), flat AS (
    SELECT * EXCLUDE (verdicts), unnest(map_keys(verdicts)) AS rule_name, unnest(map_values(verdicts)) AS failed
    FROM judged
)
SELECT *,
    regexp_matches(rule_name, '^(null_|duplicate_|invalid_timestamp_order_)|_raw_payload$') AS is_envelope_rule,
    CASE WHEN regexp_matches(rule_name, '_outside_|_out_of_range|_practice_id_|_mismatch_|^empty_(title|content)')
        THEN 'WARNING' ELSE 'FAIL' END AS severity
FROM flat
