-- Raw questions with UTC times, their record id, and the payload if it is readable.
WITH envelope AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(created_at)) AS created_at,
        make_timestamp(epoch_us(ingestion_time)) AS ingestion_time),
        try_cast(raw_payload AS JSON) AS doc
    FROM question_bank
)
SELECT * EXCLUDE (doc),
    coalesce(question_id, '__NULL__') || '||' || coalesce(question_version::VARCHAR, '__NULL__') AS record_id,
    CASE WHEN json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.difficulty_level'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        AND coalesce(json_type(doc, '$.is_active'), 'NULL') IN ('NULL', 'BOOLEAN')
    THEN doc END AS payload
FROM envelope
