-- uses: feeder_commercial_losses
SELECT regional,
       round(sum(receita_perdida_fraude_rs)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS perda_fraude_rs,
       round(sum(enf_receita_perdida_rs)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS perda_enf_rs,
       round(sum(total_perda_estimada_rs)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS perda_total_rs,
       round(sum(kwh_total_reportado)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS kwh_total,
       round(sum(enf_kwh)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS enf_total_kwh,
       count(*) AS alimentadores
FROM feeder_commercial_losses GROUP BY regional
