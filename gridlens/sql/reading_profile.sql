-- uses: decode_meter_readings
SELECT leituras, anomalias, tensao_critica, fraude, estimadas,
       CASE WHEN leituras = 0 THEN NULL ELSE anomalias / leituras * 100 END AS pct_anomalias,
       CASE WHEN leituras = 0 THEN NULL ELSE tensao_critica / leituras * 100 END AS pct_tensao_critica,
       kwh_medio, tensao_media
FROM (
    SELECT count(*) AS leituras,
        count(*) FILTER (WHERE is_anomalia_consumo) AS anomalias,
        count(*) FILTER (WHERE is_tensao_critica) AS tensao_critica,
        count(*) FILTER (WHERE is_possivel_fraude) AS fraude,
        count(*) FILTER (WHERE is_leitura_estimada) AS estimadas,
        CAST(sum(CAST(kwh_ativo AS DECIMAL(30,8))) AS DOUBLE) / count(kwh_ativo) AS kwh_medio,
        CAST(sum(CAST(tensao_v AS DECIMAL(30,8))) AS DOUBLE) / count(tensao_v) AS tensao_media
    FROM decode_meter_readings
) AS a
