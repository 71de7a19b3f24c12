-- uses: curate_meter_readings
SELECT alimentador_id, ano, mes, leituras, adequadas, precarias, criticas,
       round((precarias / leituras * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS pct_precaria,
       round((criticas / leituras * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS pct_critica
FROM (
    SELECT alimentador_id, CAST(year(ts_leitura) AS INTEGER) AS ano, CAST(month(ts_leitura) AS INTEGER) AS mes,
        count(*) AS leituras,
        count(*) FILTER (WHERE classe_tensao_aneel = 'ADEQUADA') AS adequadas,
        count(*) FILTER (WHERE classe_tensao_aneel = 'PRECARIA') AS precarias,
        count(*) FILTER (WHERE classe_tensao_aneel = 'CRITICA') AS criticas
    FROM curate_meter_readings WHERE ts_leitura IS NOT NULL GROUP BY 1, 2, 3
) AS g
