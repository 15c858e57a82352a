-- Raw feedback with UTC times, its record id, and the payload if it is readable.
WITH envelope AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(feedback_time)) AS feedback_time,
        make_timestamp(epoch_us(ingestion_time)) AS ingestion_time),
        try_cast(raw_payload AS JSON) AS doc
    FROM learning_feedback
)
SELECT * EXCLUDE (doc),
    coalesce(feedback_id, '__NULL__') AS record_id,
    date_diff('second', feedback_time, ingestion_time) AS delay_seconds,
    CASE WHEN json_type(doc) = 'OBJECT'
        AND list_has_all(['NULL', 'ARRAY'], json_type(doc, ['$.topics_feedback']))
        AND list_has_all(['NULL', 'OBJECT'], json_type(doc, '$.topics_feedback[*]'))
        AND list_has_all(['NULL', 'BOOLEAN'], list_concat(
            json_type(doc, ['$.still_confused']), json_type(doc, '$.topics_feedback[*].still_confused')))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], list_concat(
            json_type(doc, [
                '$.confidence_before_score', '$.perceived_understanding_before_score', '$.expected_difficulty_score',
                '$.confidence_after_score', '$.perceived_understanding_after_score', '$.perceived_difficulty_score',
                '$.overall_confidence_score', '$.overall_motivation_score', '$.overall_stress_score']),
            json_type(doc, '$.topics_feedback[*].perceived_understanding_score'),
            json_type(doc, '$.topics_feedback[*].confidence_score')))
    THEN doc END AS payload
FROM envelope
