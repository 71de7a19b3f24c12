-- uses: decode_meter_readings
SELECT * EXCLUDE (_rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY leitura_id
        ORDER BY _kafka_timestamp DESC, _kafka_partition DESC, _kafka_offset DESC) AS _rn
    FROM decode_meter_readings
) AS ranked
WHERE _rn = 1
