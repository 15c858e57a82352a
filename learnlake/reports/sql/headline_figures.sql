-- The figures that do not depend on the model.
SELECT
    (SELECT count(*) FROM current_learners) AS total_learners,
    (SELECT count(DISTINCT event_id) FROM fact_learning_interaction) AS total_learning_events,
    (SELECT count(*) FROM fact_practice_attempt) AS total_practice_attempts,
    (SELECT count(DISTINCT topic_key) FROM fact_learner_concept_state WHERE mastery_score < 0.6) AS weak_concepts,
    (SELECT avg(mastery_score) FROM fact_learner_concept_state) AS average_mastery
