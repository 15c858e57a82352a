WITH submissions AS (
    SELECT event_id, user_id, event_time, json_extract(doc, '$.answers[*]') AS answers
    FROM (SELECT *, raw_payload::JSON AS doc FROM first_messages)
    WHERE event_type = 'practice_submitted'
        AND list_has_all(['NULL', 'BOOLEAN'], json_type(doc, ['$.possible_confusion']))
        AND list_has_all(['NULL', 'ARRAY'], json_type(doc, [
            '$.important_points', '$.detected_concepts', '$.difficulty_indicators', '$.answers']))
        AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.answers[*]'))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], list_concat(
            json_type(doc, '$.answers[*].question_version'),
            json_type(doc, '$.answers[*].hints_used'),
            json_type(doc, '$.answers[*].attempt_duration_seconds')))
), entries AS (
    SELECT event_id, answer_position::INT AS answer_position, user_id, event_time,
        answer ->> 'question_id' AS question_id,
        (answer ->> 'question_version')::INT AS question_version,
        answer ->> 'selected_option_letter' AS selected_option_letter
    FROM (SELECT *, unnest(answers) AS answer, generate_subscripts(answers, 1) AS answer_position FROM submissions)
)
SELECT entries.*, selected_option_letter = correct_option_letter AS is_correct,
    if(selected_option_letter = correct_option_letter, 1, 0)::DOUBLE AS score
FROM entries
LEFT JOIN silver_question_bank USING (question_id, question_version)
