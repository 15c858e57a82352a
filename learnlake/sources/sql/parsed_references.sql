-- Raw passages with UTC times, their record id, and the payload if it is readable.
WITH envelope AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(import_time)) AS import_time,
        make_timestamp(epoch_us(ingestion_time)) AS ingestion_time),
        try_cast(raw_payload AS JSON) AS doc
    FROM reference_materials
)
SELECT * EXCLUDE (doc),
    coalesce(reference_id, '__NULL__') AS record_id,
    CASE WHEN json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.page_number'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    THEN doc END AS payload
FROM envelope
