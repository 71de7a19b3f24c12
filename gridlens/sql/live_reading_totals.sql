-- uses: decode_meter_readings
SELECT count(leitura_id) AS readings,
       count(*) FILTER (WHERE is_anomalia_consumo) AS anomalias,
       count(*) FILTER (WHERE is_tensao_critica) AS tensao_critica,
       count(*) FILTER (WHERE is_possivel_fraude) AS possivel_fraude,
       count(*) FILTER (WHERE is_leitura_estimada) AS estimadas,
       coalesce(CAST(sum(CAST(kwh_ativo AS DECIMAL(30,8))) AS DOUBLE), 0.0) AS kwh_total,
       CASE WHEN floor((epoch_us(max(_kafka_timestamp)) - epoch_us(min(_kafka_timestamp))) / 1000000) > 0
            THEN count(*) / floor((epoch_us(max(_kafka_timestamp)) - epoch_us(min(_kafka_timestamp))) / 1000000)
       END AS messages_per_second
FROM decode_meter_readings
