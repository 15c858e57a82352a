WITH ranges AS (
    SELECT 'fact_practice_attempt' AS table_name, 'practice_attempt_ranges' AS rule_name, [score] AS shares,
        least(hints_used, attempt_duration_seconds, attempt_number - 1) < 0 AS other_fault
    FROM fact_practice_attempt
    UNION ALL
    SELECT 'fact_ai_insight_validation', 'ai_validation_score_ranges',
        [extraction_confidence, semantic_match_score, reliability_score], false
    FROM fact_ai_insight_validation
    UNION ALL
    SELECT 'fact_learner_concept_state', 'concept_state_ranges',
        [mastery_score, difficulty_score, confidence_score, struggle_risk_score],
        repeated_mistake_count < 0 OR evidence_count < 1
    FROM fact_learner_concept_state
    UNION ALL
    SELECT 'agg_illusion_of_learning', 'illusion_score_ranges', [practice_score, abs(illusion_gap_score)], false
    FROM agg_illusion_of_learning
    UNION ALL
    SELECT 'agg_concept_weakness_daily', 'weakness_score_ranges',
        [failure_rate, avg_score, avg_confidence_score, difficulty_score], false
    FROM agg_concept_weakness_daily
    UNION ALL
    SELECT 'agg_learning_progress_daily', 'progress_score_ranges',
        [avg_mastery_score, avg_practice_score, hint_usage_rate, still_confused_rate], false
    FROM agg_learning_progress_daily
), periods AS (
    SELECT MAP {
        'one_current_row_per_user':
            row_number() OVER in_time = 1 AND count(*) FILTER (is_current) OVER (PARTITION BY user_id) != 1,
        'historical_rows_have_valid_to': NOT is_current AND valid_to IS NULL,
        'current_rows_have_null_valid_to': is_current AND valid_to IS NOT NULL,
        'valid_from_not_null': valid_from IS NULL,
        'valid_to_greater_than_valid_from': valid_to <= valid_from,
        'no_overlapping_validity_periods': valid_to > lead(valid_from) OVER in_time
    } AS verdicts
    FROM dim_learner
    WINDOW in_time AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST)
)
SELECT 'ranges' AS rule_group, table_name, rule_name, count(*) AS total_rows,
    count(*) FILTER (list_min(shares) < 0 OR list_max(shares) > 1 OR other_fault) AS failed_rows
FROM ranges GROUP BY table_name, rule_name
UNION ALL
SELECT 'scd2', 'dim_learner', rule_name, count(*), count(*) FILTER (failed)
FROM (SELECT unnest(map_keys(verdicts)) AS rule_name, unnest(map_values(verdicts)) AS failed FROM periods)
GROUP BY rule_name
