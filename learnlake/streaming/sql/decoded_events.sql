WITH documents AS (
    SELECT *, try(decode(kafka_value)) AS raw_payload, try_cast(try(decode(kafka_value)) AS JSON) AS doc
    FROM event_messages
)
SELECT kafka_partition, kafka_offset,
    make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
    try(decode(kafka_key)) AS kafka_key,
    doc ->> 'event_id' AS event_id,
    doc ->> 'user_id' AS user_id,
    doc ->> 'session_id' AS session_id,
    doc ->> 'event_type' AS event_type,
    doc ->> 'topic_id' AS topic_id,
    doc ->> 'question_id' AS question_id,
    try_cast(regexp_extract((doc -> 'attempt_number')::VARCHAR, '^-?\d+$') AS INT) AS attempt_number,
    try_cast(regexp_extract((doc -> 'is_correct')::VARCHAR, '^(true|false)$') AS BOOLEAN) AS is_correct,
    try_cast(regexp_extract((doc -> 'score')::VARCHAR, '^-?\d.*') AS DOUBLE) AS score,
    try_cast(regexp_extract((doc -> 'hints_used')::VARCHAR, '^-?\d+$') AS INT) AS hints_used,
    try_cast(regexp_extract((doc -> 'attempt_duration_seconds')::VARCHAR, '^-?\d+$') AS INT)
        AS attempt_duration_seconds,
    make_timestamp(epoch_us(try_cast(
        regexp_replace(doc ->> 'event_time', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))) AS event_time,
    doc ->> 'produced_at' AS produced_at,
    CASE event_type WHEN 'practice_submitted' THEN 'practice_app' WHEN 'ai_learning_interaction' THEN 'chat'
        ELSE 'kafka' END AS source_system,
    raw_payload
FROM documents
WHERE json_type(doc) = 'OBJECT' AND event_id IS NOT NULL
