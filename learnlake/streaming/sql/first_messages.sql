SELECT *
FROM decoded_events
QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
