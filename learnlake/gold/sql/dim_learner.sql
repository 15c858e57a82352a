SELECT row_number() OVER (ORDER BY user_id, profile_updated_at) AS user_key,
    user_id, registration_date, preferred_language, background_level, learning_goal, main_domain, profile_updated_at,
    profile_updated_at AS valid_from,
    lead(profile_updated_at) OVER (PARTITION BY user_id ORDER BY profile_updated_at) AS valid_to,
    valid_to IS NULL AS is_current,
    true AS is_active
FROM trusted_profiles
