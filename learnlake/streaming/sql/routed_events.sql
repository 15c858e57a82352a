WITH routed AS (
    SELECT *, date_diff('second', event_time, kafka_timestamp) / 3600 AS arrival_delay_hours,
        if(arrival_delay_hours <= 48, 'ACCEPTED', 'TOO_LATE') AS late_arrival_status
    FROM decoded_events
)
SELECT kafka_partition, kafka_offset, event_id, event_time, arrival_delay_hours, late_arrival_status,
    late_arrival_status = 'ACCEPTED' AND 1 = row_number() OVER (
        PARTITION BY event_id, late_arrival_status ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS is_stored
FROM routed
