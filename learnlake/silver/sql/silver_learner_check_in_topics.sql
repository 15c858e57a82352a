WITH entries AS (
    SELECT *, unnest(ratings) AS rating, generate_subscripts(ratings, 1) AS place
    FROM (SELECT *, json_extract(payload, '$.topics_feedback[*]') AS ratings FROM timely_feedback)
    WHERE feedback_stage = 'general_check_in'
)
SELECT feedback_id, user_id, session_id,
    rating ->> 'topic_id' AS topic_id,
    feedback_time,
    (rating ->> 'perceived_understanding_score')::INT AS perceived_understanding_score,
    (rating ->> 'confidence_score')::INT AS topic_confidence_score,
    (rating ->> 'still_confused')::BOOLEAN AS still_confused
FROM entries
WHERE topic_id IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY feedback_id, topic_id)
