SELECT DISTINCT source_table, record_id, record_time, ingestion_time
FROM bronze_verdicts
ANTI JOIN bronze_quarantine_entries USING (source_table, record_id)
