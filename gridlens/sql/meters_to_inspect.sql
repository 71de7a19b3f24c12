-- uses: local_readings
SELECT medidor_id, count(*) AS leituras, count(*) FILTER (WHERE pontos >= 50) AS leituras_suspeitas,
       CAST(max(pontos) AS INTEGER) AS score_maximo,
       min(ts_leitura) FILTER (WHERE pontos >= 50) AS primeira_suspeita,
       max(ts_leitura) FILTER (WHERE pontos >= 50) AS ultima_suspeita,
       sum(kwh_ativo) FILTER (WHERE pontos >= 50) AS kwh_suspeito,
       sum(kwh_ativo * 0.5 * CASE tipo_medidor WHEN 'RESIDENCIAL' THEN 0.75 WHEN 'COMERCIAL' THEN 0.65 WHEN 'INDUSTRIAL' THEN 0.45
           WHEN 'RURAL' THEN 0.55 WHEN 'PODER_PUBLICO' THEN 0.60 ELSE 0.65 END) FILTER (WHERE pontos >= 50) AS receita_perdida_rs
FROM (
    SELECT *, CASE WHEN kwh_ativo < media * 0.3 THEN 40 ELSE 0 END + CASE WHEN is_possivel_fraude THEN 20 ELSE 0 END
        + CASE WHEN z >= 3 OR round((z / 3 * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 1) >= 80 THEN 10 ELSE 0 END AS pontos
    FROM (
        SELECT *, CASE WHEN desvio > 0 THEN round((abs(kwh_ativo - media) / desvio)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE
                       ELSE 0.0 END AS z
        FROM (
            SELECT *, CAST(sum(CAST(kwh_ativo AS DECIMAL(30,8))) OVER p AS DOUBLE) / count(kwh_ativo) OVER p AS media,
                   stddev_samp(kwh_ativo) OVER p AS desvio
            FROM local_readings
            WINDOW p AS (PARTITION BY alimentador_id, tipo_medidor)
        ) AS a
    ) AS b
) AS c
WHERE medidor_id IS NOT NULL
GROUP BY medidor_id
HAVING leituras_suspeitas > 0
