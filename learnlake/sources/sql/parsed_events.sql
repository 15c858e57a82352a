-- Raw events with UTC times, their record id, and the payload if it is readable.
WITH envelope AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(ingestion_time)) AS ingestion_time),
        try_cast(raw_payload AS JSON) AS doc
    FROM learning_events
)
SELECT * EXCLUDE (doc),
    coalesce(event_id, '__NULL__') AS record_id,
    CASE WHEN json_type(doc) = 'OBJECT'
        AND list_has_all(['NULL', 'BOOLEAN'], json_type(doc, ['$.possible_confusion']))
        AND list_has_all(['NULL', 'ARRAY'], json_type(doc, [
            '$.important_points', '$.detected_concepts', '$.difficulty_indicators', '$.answers']))
        AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.answers[*]'))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], list_concat(
            json_type(doc, '$.answers[*].question_version'),
            json_type(doc, '$.answers[*].hints_used'),
            json_type(doc, '$.answers[*].attempt_duration_seconds')))
    THEN doc END AS payload
FROM envelope
