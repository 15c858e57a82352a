-- Raw profiles with UTC times, their record id, and the payload if it is readable.
WITH envelope AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(profile_updated_at)) AS profile_updated_at,
        make_timestamp(epoch_us(ingestion_time)) AS ingestion_time)
    FROM learner_profiles
)
SELECT *,
    coalesce(user_id, '__NULL__') || '||' || coalesce(profile_updated_at::VARCHAR, '__NULL__') AS record_id,
    CASE WHEN json_type(try_cast(raw_payload AS JSON)) = 'OBJECT' THEN try_cast(raw_payload AS JSON) END AS payload
FROM envelope
