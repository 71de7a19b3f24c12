-- uses: keep_latest_meter_readings
-- Deduplicated readings with their date in the customers' time zone.
SELECT *, CAST(ts_leitura AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS dia
FROM (
    SELECT *, make_timestamp(epoch_us(try_strptime(regexp_replace(timestamp_leitura, 'Z$', '+00:00'),
            ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts_leitura
    FROM keep_latest_meter_readings
) AS t
