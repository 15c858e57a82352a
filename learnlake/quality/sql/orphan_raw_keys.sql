WITH answers AS (
    SELECT unnest(json_extract(payload, '$.answers[*]')) AS answer FROM parsed_events
), used AS (
    SELECT 'event_user' AS link_name, user_id AS missing_key FROM parsed_events
    UNION ALL SELECT 'feedback_user', user_id FROM parsed_feedback
    UNION ALL SELECT 'answer_question', (answer ->> 'question_id') || '||' || (answer ->> 'question_version')
        FROM answers
    UNION ALL SELECT 'feedback_practice', practice_id FROM parsed_feedback
), defined AS (
    SELECT unnest(['event_user', 'feedback_user']) AS link_name, user_id AS missing_key FROM parsed_profiles
    UNION ALL SELECT 'answer_question', question_id || '||' || question_version FROM parsed_questions
    UNION ALL SELECT 'feedback_practice', payload ->> 'practice_id' FROM parsed_events
)
SELECT link_name, missing_key, count(*) AS referring_rows
FROM used ANTI JOIN defined USING (link_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
