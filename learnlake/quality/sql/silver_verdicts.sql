-- One row per Silver row and content rule, saying whether the row fails it.
WITH judged AS (
    SELECT 'catalog' AS family, * FROM silver_catalog_verdicts
    UNION ALL SELECT 'activity', * FROM silver_activity_verdicts
    UNION ALL SELECT 'feedback', * FROM silver_feedback_verdicts
    UNION ALL SELECT 'insight', * FROM silver_insight_verdicts
    UNION ALL SELECT 'taxonomy_evidence', * FROM silver_taxonomy_evidence_verdicts
), flat AS (
    SELECT family, source_table, record_id,
        unnest(map_keys(verdicts)) AS rule_name, unnest(map_values(verdicts)) AS failed
    FROM judged
    UNION ALL
    SELECT family, source_table, record_id,
        'missing_required_fields', len([part FOR part IN required IF trim(part, ' ') != '']) < len(required)
    FROM judged
)
SELECT *,
    if(rule_name IN ('duplicate_content_hash', 'source_system_mismatch_by_event_type'), 'WARNING', 'CRITICAL')
        AS severity
FROM flat
