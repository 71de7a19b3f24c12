-- uses: keep_latest_meter_readings
SELECT *,
    CASE WHEN tensao_v >= tensao_nominal_v * 0.95 AND tensao_v <= tensao_nominal_v * 1.05 THEN 'ADEQUADA'
         WHEN (tensao_v >= tensao_nominal_v * 0.90 AND tensao_v < tensao_nominal_v * 0.95)
           OR (tensao_v > tensao_nominal_v * 1.05 AND tensao_v <= tensao_nominal_v * 1.10) THEN 'PRECARIA'
         ELSE 'CRITICA' END AS classe_tensao_aneel,
    round((abs(tensao_v - tensao_nominal_v) / tensao_nominal_v * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE
        AS desvio_tensao_pct,
    CASE WHEN fator_potencia >= 0.95 THEN 'EXCELENTE' WHEN fator_potencia >= 0.92 THEN 'BOM'
         WHEN fator_potencia >= 0.85 THEN 'REGULAR' ELSE 'RUIM' END AS classe_fp,
    CAST(hour(ts_leitura) AS INTEGER) AS hora_leitura,
    CAST(dayofweek(ts_leitura) + 1 AS INTEGER) AS dia_semana,
    CAST(month(ts_leitura) AS INTEGER) AS mes_leitura,
    CASE WHEN hour(ts_leitura) BETWEEN 0 AND 5 THEN 'MADRUGADA'
         WHEN hour(ts_leitura) BETWEEN 6 AND 11 THEN 'MANHA'
         WHEN hour(ts_leitura) BETWEEN 12 AND 17 THEN 'TARDE' ELSE 'NOITE' END AS periodo_dia
FROM (
    SELECT *,
        CASE tipo_medidor WHEN 'INDUSTRIAL' THEN 380.0 WHEN 'RURAL' THEN 127.0 ELSE 220.0 END::DOUBLE
            AS tensao_nominal_v,
        make_timestamp(epoch_us(try_strptime(regexp_replace(timestamp_leitura, 'Z$', '+00:00'),
            ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts_leitura
    FROM keep_latest_meter_readings
) AS q
