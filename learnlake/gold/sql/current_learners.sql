SELECT user_id, user_key FROM dim_learner WHERE is_current
