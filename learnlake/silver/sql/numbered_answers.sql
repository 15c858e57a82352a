-- Every submitted answer with its place in the event, its grade and its attempt number.
WITH entries AS (
    SELECT *, unnest(answers) AS answer, generate_subscripts(answers, 1) AS answer_position
    FROM (SELECT *, json_extract(payload, '$.answers[*]') AS answers FROM admitted_events)
    WHERE event_type = 'practice_submitted'
), typed AS (
    SELECT event_id, user_id, session_id,
        payload ->> 'practice_id' AS practice_id,
        answer ->> 'question_id' AS question_id,
        (answer ->> 'question_version')::INT AS question_version,
        event_time AS attempt_time,
        answer ->> 'selected_option_letter' AS selected_option_letter,
        (answer ->> 'hints_used')::INT AS hints_used,
        (answer ->> 'attempt_duration_seconds')::INT AS attempt_duration_seconds,
        answer_position, ingestion_time
    FROM entries
)
SELECT typed.*,
    selected_option_letter = correct_option_letter AS is_correct,
    if(selected_option_letter = correct_option_letter, 1, 0)::DOUBLE AS score,
    (row_number() OVER (
        PARTITION BY user_id, typed.question_id ORDER BY attempt_time, event_id, answer_position
    ))::INT AS attempt_number
FROM typed
LEFT JOIN silver_question_bank USING (question_id, question_version)
