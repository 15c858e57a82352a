SELECT *
FROM silver_learner_profiles
WHERE 'learner_profiles/' || user_id || '||' || profile_updated_at NOT IN (FROM distrusted)
