WITH question_topics AS (
    SELECT question_id, question_version, topic_key
    FROM question_paths
    JOIN dim_topic ON taxonomy_id = subtopic_node
    WHERE 'question_bank/' || question_id || '||' || question_version NOT IN (FROM distrusted)
)
SELECT sha256(concat_ws('||', attempt_id, event_id, question_id)) AS attempt_key,
    attempt_id, event_id, user_key, session_id, topic_key, practice_id, question_id, question_version, attempt_time,
    selected_option_letter, is_correct, score, hints_used, attempt_duration_seconds, attempt_number
FROM silver_practice_attempts
JOIN current_learners USING (user_id)
LEFT JOIN question_topics USING (question_id, question_version)
WHERE 'practice_attempts/' || attempt_id NOT IN (FROM distrusted)
