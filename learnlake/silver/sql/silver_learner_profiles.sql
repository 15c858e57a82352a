SELECT user_id,
    try_cast(regexp_extract(payload ->> 'registration_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS registration_date,
    trim(payload ->> 'preferred_language', ' ') AS preferred_language,
    array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN split(trim(payload ->> 'declared_background_level', ' '), ' ')],
        ' ') AS background_level,
    trim(payload ->> 'learning_goal', ' ') AS learning_goal,
    trim(payload ->> 'main_domain', ' ') AS main_domain,
    profile_updated_at, ingestion_time,
    profile_updated_at = max(profile_updated_at) OVER (PARTITION BY user_id) AS is_current
FROM parsed_profiles
WHERE record_id IN (SELECT record_id FROM bronze_admitted_rows WHERE source_table = 'bronze.learner_profiles')
