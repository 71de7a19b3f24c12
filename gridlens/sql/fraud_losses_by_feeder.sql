-- uses: curate_meter_readings
SELECT alimentador_id, l.s AS subestacao_id, l.r AS regional, l.m AS municipio, total_leituras,
       leituras_suspeitas,
       round((leituras_suspeitas / total_leituras * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS pct_suspeitas,
       round(kwh::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS kwh_total_reportado,
       round(desviado::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS kwh_estimado_desviado,
       round(receita::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS receita_perdida_fraude_rs,
       score_fraude_medio
FROM (
    SELECT alimentador_id,
        first({'s': subestacao_id, 'r': regional, 'm': municipio}
              ORDER BY subestacao_id NULLS FIRST, regional NULLS FIRST, municipio NULLS FIRST) AS l,
        count(*) AS total_leituras,
        count(*) FILTER (WHERE is_suspeita_fraude AND medidor_id IS NOT NULL) AS leituras_suspeitas,
        CAST(sum(CAST(delta_kwh_ajustado AS DECIMAL(30,8))) AS DOUBLE) AS kwh,
        CAST(sum(CAST(CASE WHEN is_suspeita_fraude THEN delta_kwh_ajustado * 1.5 ELSE 0.0 END
                      AS DECIMAL(30,8))) AS DOUBLE) AS desviado,
        CAST(sum(CAST(CASE WHEN is_suspeita_fraude THEN delta_kwh_ajustado * 0.5 *
                      CASE tipo_medidor WHEN 'RESIDENCIAL' THEN 0.75 WHEN 'COMERCIAL' THEN 0.65
                           WHEN 'INDUSTRIAL' THEN 0.45 WHEN 'RURAL' THEN 0.55 WHEN 'PODER_PUBLICO' THEN 0.60
                           ELSE 0.65 END::DOUBLE
                      ELSE 0.0 END AS DECIMAL(30,8))) AS DOUBLE) AS receita,
        CAST(sum(CAST(score_fraude AS DECIMAL(30,8))) AS DOUBLE) / count(score_fraude) AS score_fraude_medio
    FROM curate_meter_readings
    GROUP BY alimentador_id
) AS g
