SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       make_timestamp(epoch_us(min("timestamp"))) AS first_broker_time,
       make_timestamp(epoch_us(max("timestamp"))) AS last_broker_time
FROM (
    SELECT topic, "partition", "offset", key, value, "timestamp" FROM grid_event_feed
    UNION ALL
    SELECT topic, "partition", "offset", key, value, "timestamp" FROM meter_reading_feed
) AS f
GROUP BY topic, "partition"
