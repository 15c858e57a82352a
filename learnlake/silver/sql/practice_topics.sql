SELECT practice_id, user_id, session_id, subtopic_node AS taxonomy_id, count(*) AS attempt_count
FROM silver_practice_attempts
JOIN question_paths USING (question_id, question_version)
GROUP BY ALL
