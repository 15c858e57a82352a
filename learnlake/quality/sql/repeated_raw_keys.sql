SELECT source_table, record_id,
    count(*) AS copies,
    count(DISTINCT whole_row) AS distinct_rows,
    count(DISTINCT [raw_payload]) AS distinct_payloads,
    min(ingestion_time) AS first_ingestion_time,
    max(ingestion_time) AS last_ingestion_time
FROM bronze_verdicts
WHERE rule_name LIKE 'duplicate%' AND failed
GROUP BY ALL
