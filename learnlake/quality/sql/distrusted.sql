-- The quarantined Silver records, each as its table's name, a slash and its record id.
SELECT DISTINCT replace(source_table, 'silver.', '') || '/' || record_id AS record FROM silver_quarantine_entries
