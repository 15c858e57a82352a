SELECT family, source_table, rule_name, severity, count(*) AS total_rows, count(*) FILTER (failed) AS failed_rows
FROM silver_verdicts
GROUP BY ALL
