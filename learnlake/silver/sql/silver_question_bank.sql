SELECT question_id, question_version,
    trim(payload ->> 'question_text', ' ') AS question_text,
    lower(trim(payload ->> 'question_type', ' ')) AS question_type,
    trim(payload ->> 'domain', ' ') AS domain,
    trim(payload ->> 'topic', ' ') AS topic,
    trim(payload ->> 'subtopic', ' ') AS subtopic,
    (payload ->> 'difficulty_level')::INT AS difficulty_level,
    trim(payload ->> 'option_a_text', ' ') AS option_a_text,
    trim(payload ->> 'option_b_text', ' ') AS option_b_text,
    trim(payload ->> 'option_c_text', ' ') AS option_c_text,
    trim(payload ->> 'option_d_text', ' ') AS option_d_text,
    upper(trim(payload ->> 'correct_option_letter', ' ')) AS correct_option_letter,
    trim(payload ->> 'created_by', ' ') AS created_by,
    trim(payload ->> 'generation_model', ' ') AS generation_model,
    created_at,
    (payload ->> 'is_active')::BOOLEAN AS is_active,
    lower(trim(payload ->> 'validation_status', ' ')) AS validation_status,
    trim(payload ->> 'content_hash', ' ') AS content_hash
FROM parsed_questions
WHERE record_id IN (SELECT record_id FROM bronze_admitted_rows WHERE source_table = 'bronze.question_bank')
