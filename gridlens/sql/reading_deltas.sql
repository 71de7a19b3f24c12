-- uses: keep_latest_meter_readings
-- Deduplicated readings with the previous reading of the same meter and the deltas.
SELECT *,
    delta_kwh < 0 AS is_delta_negativo,
    CASE WHEN delta_kwh < 0 THEN 0.0 ELSE delta_kwh END AS delta_kwh_ajustado
FROM (
    SELECT *,
        round(((floor(epoch_us(ts_leitura) / 1000000) - floor(epoch_us(ts_leitura_anterior) / 1000000)) / 60)
              ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS intervalo_real_min,
        CASE WHEN kwh_ativo_anterior IS NULL THEN kwh_ativo
             ELSE round((kwh_ativo - kwh_ativo_anterior)::DOUBLE::VARCHAR::DECIMAL(38,20), 4)::DOUBLE
        END AS delta_kwh
    FROM (
        SELECT *,
            lag(kwh_ativo) OVER w AS kwh_ativo_anterior,
            lag(ts_leitura) OVER w AS ts_leitura_anterior
        FROM (
            SELECT *,
                make_timestamp(epoch_us(try_strptime(regexp_replace(timestamp_leitura, 'Z$', '+00:00'),
                    ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts_leitura
            FROM keep_latest_meter_readings
        ) AS t
        WINDOW w AS (PARTITION BY medidor_id ORDER BY ts_leitura ASC NULLS FIRST, leitura_id ASC NULLS FIRST)
    ) AS l
) AS d
