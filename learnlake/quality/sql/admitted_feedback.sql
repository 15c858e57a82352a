SELECT *
FROM parsed_feedback
WHERE record_id IN (SELECT record_id FROM bronze_admitted_rows WHERE source_table = 'bronze.learning_feedback')
