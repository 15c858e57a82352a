SELECT event_id, activity.user_id, event_time, user_key, valid_from, background_level, learning_goal
FROM admitted_events AS activity
LEFT JOIN dim_learner AS learner
    ON learner.user_id = activity.user_id AND valid_from < event_time AND coalesce(valid_to >= event_time, true)
