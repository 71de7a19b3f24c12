-- uses: decode_grid_events
-- The first delivery of each event within seven days of the event, with its parsed time.
SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY evento_id ORDER BY _kafka_timestamp, _kafka_partition, _kafka_offset) AS _rn
    FROM (
        SELECT *, make_timestamp(epoch_us(try_strptime(regexp_replace(timestamp_evento, 'Z$', '+00:00'),
            ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts_evento
        FROM decode_grid_events
    ) AS t
    WHERE evento_id IS NOT NULL AND (ts_evento IS NULL OR _kafka_timestamp <= ts_evento + INTERVAL 7 DAY)
) AS r WHERE _rn = 1
