WITH pairs AS (
    SELECT anchor.*, confidence_score, still_confused,
        feedback_stage = 'before_practice' AND form.session_id = anchor.session_id AS own_before,
        feedback_stage = 'after_practice' AND form.session_id != anchor.session_id AS other_after
    FROM prediction_times AS anchor
    LEFT JOIN fact_learning_feedback AS form ON form.user_key = anchor.user_key AND feedback_time < prediction_time
)
SELECT user_key, topic_key, session_id, prediction_time,
    count(*) FILTER (other_after) AS earlier_forms,
    avg(confidence_score) FILTER (own_before) AS confidence_before_avg,
    avg(confidence_score) FILTER (other_after) AS confidence_after_avg,
    avg(still_confused::INT) FILTER (other_after) AS still_confused_rate
FROM pairs
GROUP BY ALL
