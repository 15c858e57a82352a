-- Brute force: every name is scored against every passage.
WITH passages AS MATERIALIZED (
    SELECT reference_id,
        lower(coalesce(title, '')) AS title,
        lower(coalesce(topic, '')) AS topic,
        lower(coalesce(content_text, '')) AS content_text,
        CASE reliability_level WHEN 'official' THEN 1 WHEN 'approved' THEN 0.8 WHEN 'external' THEN 0.6
            ELSE 0.4 END AS weight
    FROM silver_reference_materials
), scored AS (
    SELECT dynamic_concept_name, reference_id, weight,
        if(contains(title, lower(dynamic_concept_name)), 0.5, 0)
            + if(contains(topic, lower(dynamic_concept_name)), 0.3, 0)
            + if(contains(content_text, lower(dynamic_concept_name)), 0.2, 0) AS score
    FROM (SELECT DISTINCT dynamic_concept_name FROM silver_ai_extracted_insights), passages
), best AS (
    SELECT * FROM scored
    QUALIFY 1 = row_number() OVER (PARTITION BY dynamic_concept_name ORDER BY score DESC, reference_id)
)
SELECT sha256(concat_ws('||', insight_id, reference_id)) AS validation_id,
    insight_id, reference_id, user_id, session_id, insight.dynamic_concept_name,
    extracted_at AS validation_time,
    score::DOUBLE AS semantic_match_score,
    round(0.7 * score + 0.3 * weight, 2)::DOUBLE AS reliability_score,
    false AS contradiction_flag,
    CASE WHEN score >= 0.7 THEN 'validated' WHEN score >= 0.3 THEN 'weak_match'
        ELSE 'no_reference' END AS validation_status
FROM silver_ai_extracted_insights AS insight
JOIN best ON best.dynamic_concept_name IS NOT DISTINCT FROM insight.dynamic_concept_name
