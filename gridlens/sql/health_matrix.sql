-- uses: feeder_asset_health
SELECT regional, classificacao_saude, count(*) AS alimentadores,
       round(avg(indice_saude)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS indice_medio,
       round(avg(total_falhas)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS falhas_medio,
       round(avg(mttr_min)::DOUBLE::VARCHAR::DECIMAL(38,20), 0)::DOUBLE AS mttr_medio_min,
       CAST(sum(total_clientes_afetados) AS BIGINT) AS clientes_afetados_total
FROM feeder_asset_health GROUP BY 1, 2
