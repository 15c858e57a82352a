SELECT sha256('manual|' || source_table || '|' || rule_name) AS check_id, *,
    if(failed_rows = 0, 'PASS', severity) AS status,
    if(failed_rows = 0, 'no_action', 'quarantine_audit_copy') AS action_taken
FROM (FROM bronze_envelope_checks UNION ALL FROM bronze_content_checks)
