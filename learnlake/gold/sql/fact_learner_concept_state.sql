SELECT * REPLACE (1 AS state_version) FROM concept_state_history WHERE is_current
