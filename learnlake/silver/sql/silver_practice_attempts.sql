SELECT sha256(concat_ws('||', event_id, question_id, attempt_number)) AS attempt_id,
    event_id, user_id, session_id, practice_id, question_id, question_version, attempt_time, selected_option_letter,
    is_correct, score, hints_used, attempt_duration_seconds, attempt_number
FROM numbered_answers
