SELECT source_table,
    count(DISTINCT record_id) AS held_before,
    count(DISTINCT record_id) FILTER (severity != 'WARNING') AS held_after
FROM bronze_quarantine_entries
GROUP BY source_table
