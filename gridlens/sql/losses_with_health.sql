-- uses: feeder_commercial_losses, feeder_asset_health
SELECT l.regional, l.alimentador_id, l.municipio, l.nivel_risco_perda,
       round(l.total_perda_estimada_rs::DOUBLE::VARCHAR::DECIMAL(38,20), 0)::DOUBLE AS perda_total_rs,
       round(l.receita_perdida_fraude_rs::DOUBLE::VARCHAR::DECIMAL(38,20), 0)::DOUBLE AS perda_fraude_rs,
       round(l.enf_receita_perdida_rs::DOUBLE::VARCHAR::DECIMAL(38,20), 0)::DOUBLE AS perda_enf_rs,
       l.pct_suspeitas AS pct_fraude, h.indice_saude, h.classificacao_saude
FROM feeder_commercial_losses AS l
LEFT JOIN feeder_asset_health AS h ON h.alimentador_id = l.alimentador_id
WHERE l.nivel_risco_perda IN ('CRITICO', 'ALTO')
ORDER BY l.total_perda_estimada_rs DESC, l.alimentador_id NULLS FIRST
LIMIT 15
