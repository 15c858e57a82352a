SELECT * EXCLUDE (record_id, payload) FROM parsed_events WHERE source_system IS DISTINCT FROM 'kafka'
