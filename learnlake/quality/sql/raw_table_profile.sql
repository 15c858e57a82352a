WITH whole_rows AS (
    SELECT 'learner_profiles' AS table_name, to_json(raw) AS doc FROM learner_profiles AS raw
    UNION ALL SELECT 'question_bank', to_json(raw) FROM question_bank AS raw
    UNION ALL SELECT 'reference_materials', to_json(raw) FROM reference_materials AS raw
    UNION ALL SELECT 'learning_events', to_json(raw) FROM learning_events AS raw
    UNION ALL SELECT 'learning_feedback', to_json(raw) FROM learning_feedback AS raw
), cells AS (
    SELECT table_name, total_rows, column_name, doc ->> column_name AS cell
    FROM (SELECT *, unnest(json_keys(doc)) AS column_name
          FROM (SELECT *, count(*) OVER (PARTITION BY table_name) AS total_rows FROM whole_rows))
)
SELECT table_name, column_name, 'nulls' AS measure, NULL::VARCHAR AS category,
    count(*) FILTER (cell IS NULL) AS row_count, total_rows
FROM cells GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'blanks', NULL, count(*) FILTER (trim(cell, ' ') = ''), total_rows
FROM cells GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'value', cell, count(*), total_rows
FROM cells
WHERE column_name IN ('source_system', 'source_type', 'event_type', 'feedback_stage') AND cell IS NOT NULL
GROUP BY ALL
