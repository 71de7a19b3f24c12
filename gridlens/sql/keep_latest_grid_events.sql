-- uses: decode_grid_events
SELECT * EXCLUDE (_rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY evento_id
        ORDER BY _kafka_timestamp DESC, _kafka_partition DESC, _kafka_offset DESC) AS _rn
    FROM decode_grid_events
) AS ranked
WHERE _rn = 1
