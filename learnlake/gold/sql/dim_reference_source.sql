SELECT row_number() OVER (ORDER BY reference_id) AS reference_key,
    reference_id, source_name, source_type, file_name, reliability_level, domain, is_active
FROM silver_reference_materials
WHERE is_active AND 'reference_materials/' || reference_id NOT IN (FROM distrusted)
