SELECT count(*) FILTER (status = 'PASS') AS pass_count,
    count(*) FILTER (status = 'WARNING') AS warning_count,
    count(*) FILTER (status = 'FAIL') AS fail_count,
    (SELECT count(*) FROM bronze_quarantine_entries) + (SELECT count(*) FROM silver_quarantine_entries)
        AS quarantined_rows,
    if(bool_or(action_taken LIKE '%quarantine%'), 'unresolved_quarantined_rows', 'total_quarantined_rows')
        AS quarantine_count_label
FROM (FROM bronze_quality_results UNION ALL FROM silver_quality_results)
