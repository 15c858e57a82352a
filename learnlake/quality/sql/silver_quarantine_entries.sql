-- The entries without their id and JSON copy, whose exact form is free.
SELECT source_table, record_id, rule_name AS failed_rule, severity, 'OPEN' AS quarantine_status
FROM silver_verdicts
WHERE failed
