WITH options AS (
    SELECT question_id, question_version, selected_option_letter AS letter, is_correct,
        count(*) AS picks, sum(hints_used) AS hints
    FROM silver_practice_attempts
    WHERE attempt_number = 1 AND 'practice_attempts/' || attempt_id NOT IN (FROM distrusted)
    GROUP BY ALL
)
SELECT question_id, question_version, difficulty_level,
    sum(picks)::BIGINT AS first_attempts,
    sum(if(is_correct, picks, 0)) / sum(picks) AS success_rate,
    sum(hints) / sum(picks) AS avg_hints_used,
    first(letter ORDER BY picks DESC, letter) FILTER (NOT is_correct) AS top_wrong_option,
    max(if(is_correct, 0, picks)) > max(if(is_correct, picks, 0)) AS is_key_suspect
FROM options
JOIN silver_question_bank USING (question_id, question_version)
GROUP BY question_id, question_version, difficulty_level
