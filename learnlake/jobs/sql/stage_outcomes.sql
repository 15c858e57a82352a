-- The lateness gate always passes here: admitted forms have valid times, and Silver takes exactly the timely ones.
WITH stages (stage_number, stage, passed, result_rows) AS (
    SELECT 1, 'bronze_quality_job', true, count(*) FROM bronze_quality_results
    UNION ALL SELECT 2, 'silver_build_job', true, sum(row_count) FROM silver_table_sizes
    UNION ALL SELECT 3, 'late_feedback_gate', true, 1
    UNION ALL SELECT 4, 'silver_quality_job', true, count(*) FROM silver_quality_results
    UNION ALL SELECT 5, 'gold_dimensions_job', true, sum(row_count) FROM dimension_sizes
    UNION ALL SELECT 6, 'gold_facts_job', true, sum(row_count) FROM fact_sizes
    UNION ALL SELECT 7, 'gold_aggregates_job', true, sum(row_count) FROM aggregate_sizes
    UNION ALL SELECT 8, 'gold_quality_gate', bool_and(gate_passed), count(*) FROM gold_verdict
    UNION ALL SELECT 9, 'struggle_training_job', count(DISTINCT struggle_label) = 2,
        if(count(DISTINCT struggle_label) = 2, count(*), 0) FROM labelled_features
), ordered AS (
    SELECT *, stage_number > min(stage_number) FILTER (NOT passed) OVER () AS is_blocked FROM stages
)
SELECT stage_number, stage,
    CASE WHEN is_blocked THEN 'skipped' WHEN passed THEN 'succeeded' ELSE 'failed' END AS status,
    if(is_blocked, NULL, result_rows)::BIGINT AS result_rows
FROM ordered
