-- uses: feeder_commercial_losses
SELECT round(sum(total_perda_estimada_rs)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS perda_total_rs,
       round(sum(receita_perdida_fraude_rs)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS fraude_rs,
       round(sum(enf_receita_perdida_rs)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS enf_rs,
       round(sum(enf_kwh)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS enf_total_kwh,
       round(sum(kwh_estimado_desviado)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS kwh_desviado,
       count(*) AS alimentadores_analisados,
       count(*) FILTER (WHERE nivel_risco_perda = 'CRITICO') AS risco_critico,
       count(*) FILTER (WHERE nivel_risco_perda = 'ALTO') AS risco_alto
FROM feeder_commercial_losses
