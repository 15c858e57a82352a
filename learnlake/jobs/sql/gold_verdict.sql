WITH minimums (table_name, minimum) AS (VALUES
    ('dim_learner', 4), ('dim_topic', 10), ('dim_content_type', 6), ('dim_reference_source', 6),
    ('fact_learning_interaction', 6), ('fact_practice_attempt', 5), ('fact_learning_session', 3),
    ('fact_learning_feedback', 11), ('fact_ai_insight_validation', 9), ('fact_learner_concept_state', 12),
    ('agg_learner_overview_daily', 9), ('agg_concept_weakness_daily', 17), ('agg_learning_progress_daily', 9),
    ('agg_illusion_of_learning', 3), ('ml_learning_difficulty_features', 3)
), checks AS (
    FROM gold_key_checks
    UNION ALL
    FROM gold_value_checks
    UNION ALL
    SELECT 'row_count', table_name, 'minimum_rows_' || minimum, count(grain), greatest(minimum - count(grain), 0)
    FROM minimums LEFT JOIN gold_keys USING (table_name)
    GROUP BY table_name, minimum
)
SELECT *, if(failed_rows = 0, 'PASS', 'FAIL') AS status, sum(failed_rows) OVER () = 0 AS gate_passed
FROM checks
