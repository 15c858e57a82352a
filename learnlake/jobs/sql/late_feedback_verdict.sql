WITH forms AS (
    SELECT late_arrival_status AS status, CASE feedback_stage
        WHEN 'before_practice' THEN (feedback_id IN (SELECT feedback_id FROM silver_pre_practice_feedback)) IS TRUE
        WHEN 'after_practice' THEN (feedback_id IN (SELECT feedback_id FROM silver_post_practice_feedback)) IS TRUE
        WHEN 'general_check_in' THEN (feedback_id IN (SELECT feedback_id FROM silver_learner_check_in)) IS TRUE
        END AS is_loaded
    FROM feedback_lateness
)
SELECT count(*) AS source_rows,
    count(*) FILTER (status = 'ACCEPTED') AS accepted_rows,
    count(*) FILTER (status = 'TOO_LATE') AS too_late_rows,
    count(*) FILTER (status = 'INVALID_TIMESTAMP') AS invalid_timestamp_rows,
    count(*) FILTER (status = 'INVALID_NEGATIVE_DELAY') AS negative_delay_rows,
    count(*) FILTER (status = 'ACCEPTED' AND NOT is_loaded) AS accepted_missing,
    count(*) FILTER (status = 'TOO_LATE' AND is_loaded) AS too_late_present,
    invalid_timestamp_rows + negative_delay_rows + accepted_missing + too_late_present = 0 AS passed
FROM forms
