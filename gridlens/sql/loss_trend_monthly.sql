-- uses: curate_meter_readings, regulated_outages
SELECT *,
    CASE WHEN total_perda_estimada_rs >= 50000 THEN 'CRITICO' WHEN total_perda_estimada_rs >= 10000 THEN 'ALTO'
         WHEN total_perda_estimada_rs >= 1000 THEN 'MEDIO' ELSE 'BAIXO' END AS nivel_risco_perda
FROM (
    SELECT *, round((receita_perdida_fraude_rs + enf_receita_perdida_rs)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE
                  AS total_perda_estimada_rs
    FROM (
        SELECT coalesce(f.alimentador_id, e.alimentador_id) AS alimentador_id,
               coalesce(f.ano, e.ano) AS ano, coalesce(f.mes, e.mes) AS mes,
               coalesce(f.total_leituras, 0) AS total_leituras,
               coalesce(f.leituras_suspeitas, 0) AS leituras_suspeitas,
               coalesce(round(f.rev::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE, 0.0) AS receita_perdida_fraude_rs,
               coalesce(e.num_interrupcoes, 0) AS num_interrupcoes,
               coalesce(round(CAST(e.e AS DOUBLE)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE, 0.0) AS enf_kwh,
               coalesce(round(CAST(e.e * CAST(0.65 AS DECIMAL(10,4)) AS DOUBLE)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE,
                        0.0) AS enf_receita_perdida_rs
        FROM (
            SELECT alimentador_id, CAST(year(ts_leitura) AS INTEGER) AS ano, CAST(month(ts_leitura) AS INTEGER) AS mes,
                count(*) AS total_leituras,
                count(*) FILTER (WHERE is_suspeita_fraude AND medidor_id IS NOT NULL) AS leituras_suspeitas,
                CAST(sum(CAST(CASE WHEN is_suspeita_fraude THEN delta_kwh_ajustado * 0.5 *
                      CASE tipo_medidor WHEN 'RESIDENCIAL' THEN 0.75 WHEN 'COMERCIAL' THEN 0.65
                           WHEN 'INDUSTRIAL' THEN 0.45 WHEN 'RURAL' THEN 0.55 WHEN 'PODER_PUBLICO' THEN 0.60
                           ELSE 0.65 END::DOUBLE
                      ELSE 0.0 END AS DECIMAL(30,8))) AS DOUBLE) AS rev
            FROM curate_meter_readings GROUP BY 1, 2, 3
        ) AS f
        FULL JOIN (
            SELECT alimentador_id, CAST(year(ts_evento) AS INTEGER) AS ano, CAST(month(ts_evento) AS INTEGER) AS mes,
                count(*) AS num_interrupcoes,
                sum(CAST(clientes_afetados * (duracao_interrupcao_min / 60) * 0.5 AS DECIMAL(30,8))) AS e
            FROM regulated_outages GROUP BY 1, 2, 3
        ) AS e
          ON e.alimentador_id IS NOT DISTINCT FROM f.alimentador_id
         AND e.ano IS NOT DISTINCT FROM f.ano AND e.mes IS NOT DISTINCT FROM f.mes
    ) AS j
) AS t
