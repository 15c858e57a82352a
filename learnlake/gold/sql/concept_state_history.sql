-- Brute force: every day with evidence is scored afresh from all the evidence up to its end.
-- Means are fixed-point numbers of 24 decimals, nudged up by far less than any real distance from a half.
WITH unit AS (
    SELECT 1000000000000000000000000::HUGEINT AS one
), trusted AS (
    SELECT *
    FROM evidence_ledger
    JOIN current_learners USING (user_id)
    JOIN dim_topic USING (taxonomy_id)
    WHERE 'learner_concept_evidence/' || evidence_id NOT IN (FROM distrusted)
), means AS (
    SELECT user_key, topic_key,
        sum(score::INT) * (FROM unit) // count(score) AS p,
        sum(perceived_understanding_score) * (FROM unit) // (10 * count(perceived_understanding_score)) AS u,
        sum(confidence_score) * (FROM unit) // (10 * count(confidence_score)) AS c,
        sum(perceived_difficulty_score) * (FROM unit) // (10 * count(perceived_difficulty_score)) AS d,
        sum(still_confused::INT) * (FROM unit) // count(still_confused) AS x,
        greatest(count(*) FILTER (NOT is_correct) - 1, 0) AS repeated_mistake_count,
        first(score ORDER BY evidence_time DESC, evidence_id DESC)
            FILTER (evidence_type = 'practice_attempt') AS last_practice_score,
        count(*) AS evidence_count,
        max(evidence_time) AS last_evidence_time
    FROM (SELECT DISTINCT user_key, topic_key, evidence_time::DATE AS day FROM trusted)
    JOIN trusted USING (user_key, topic_key)
    WHERE evidence_time::DATE <= day
    GROUP BY user_key, topic_key, day
), blended AS (
    SELECT *, (FROM unit) // 10000 AS step,
        list_sum([5 * p, 3 * u, 2 * c]) // list_sum([5 + 0 * p, 3 + 0 * u, 2 + 0 * c]) AS mastery,
        list_sum([5 * ((FROM unit) - p), 3 * d, 2 * x]) // list_sum([5 + 0 * p, 3 + 0 * d, 2 + 0 * x]) AS difficulty
    FROM means
), stepped AS (
    SELECT *,
        (mastery + 10 + step // 2) // step AS mastery_steps,
        (difficulty + 10 + step // 2) // step AS difficulty_steps,
        (c + 10 + step // 2) // step AS confidence_steps
    FROM blended
)
SELECT user_key, topic_key, (row_number() OVER in_time)::INT AS state_version,
    mastery_steps / 10000 AS mastery_score,
    difficulty_steps / 10000 AS difficulty_score,
    confidence_steps / 10000 AS confidence_score,
    coalesce((6 * difficulty_steps + 4 * (10000 - mastery_steps) + 5) // 10, difficulty_steps, 10000 - mastery_steps)
        / 10000 AS struggle_risk_score,
    repeated_mistake_count, last_practice_score, evidence_count, last_evidence_time,
    last_evidence_time AS valid_from, lead(last_evidence_time) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM stepped
WINDOW in_time AS (PARTITION BY user_key, topic_key ORDER BY last_evidence_time)
