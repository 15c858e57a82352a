SELECT taxonomy_id, failed_rule AS rule_name, taxonomy_level, domain, topic, concept_name
FROM silver_content_taxonomy
JOIN silver_quarantine_entries ON record_id = taxonomy_id
WHERE failed_rule IN ('missing_parent', 'invalid_parent_level')
