SELECT reference_id, batch_id,
    trim(source_type, ' ') AS source_type,
    trim(source_name, ' ') AS source_name,
    trim(file_name, ' ') AS file_name,
    import_time, ingestion_time,
    trim(payload ->> 'domain', ' ') AS domain,
    trim(payload ->> 'title', ' ') AS title,
    trim(payload ->> 'topic', ' ') AS topic,
    trim(payload ->> 'content_text', ' ') AS content_text,
    lower(trim(payload ->> 'reliability_level', ' ')) AS reliability_level,
    trim(payload ->> 'author_or_owner', ' ') AS author_or_owner,
    sha256(concat_ws('||', title, content_text, author_or_owner)) AS content_hash,
    true AS is_active
FROM parsed_references
WHERE record_id IN (SELECT record_id FROM bronze_admitted_rows WHERE source_table = 'bronze.reference_materials')
