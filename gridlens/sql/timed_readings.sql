-- uses: keep_latest_meter_readings
-- Deduplicated readings that belong to a meter and a time.
SELECT * FROM (
    SELECT *, make_timestamp(epoch_us(try_strptime(regexp_replace(timestamp_leitura, 'Z$', '+00:00'),
            ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts_leitura
    FROM keep_latest_meter_readings
) AS t WHERE medidor_id IS NOT NULL AND ts_leitura IS NOT NULL
