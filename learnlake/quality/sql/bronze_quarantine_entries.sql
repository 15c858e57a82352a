-- The entries without their id and JSON copy, whose exact form is free.
SELECT source_table, record_id, rule_name AS failed_rule, severity, raw_payload, 'OPEN' AS quarantine_status
FROM (SELECT DISTINCT * FROM bronze_verdicts WHERE failed)
