SELECT source_table, rule_name, severity, count(*) AS total_rows, count(*) FILTER (failed) AS failed_rows
FROM bronze_verdicts
WHERE NOT is_envelope_rule
GROUP BY ALL
