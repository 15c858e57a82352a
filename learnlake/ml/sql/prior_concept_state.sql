SELECT anchor.*, state_version, valid_from,
    mastery_score AS historical_mastery_score,
    difficulty_score AS historical_difficulty_score,
    coalesce(repeated_mistake_count, 0) AS repeated_mistake_count
FROM prediction_times AS anchor
ASOF LEFT JOIN concept_state_history AS earlier
    ON earlier.user_key = anchor.user_key AND earlier.topic_key = anchor.topic_key AND prediction_time > valid_from
