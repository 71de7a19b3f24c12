-- uses: feeder_asset_health
SELECT regional,
       round(avg(indice_saude)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS indice_medio,
       count(*) AS alimentadores,
       count(*) FILTER (WHERE classificacao_saude = 'CRITICO') AS criticos,
       count(*) FILTER (WHERE classificacao_saude = 'ATENCAO') AS atencao,
       count(*) FILTER (WHERE classificacao_saude = 'NORMAL') AS normais,
       round(avg(mttr_min)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS mttr_medio_min,
       round(avg(mtbf_horas)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS mtbf_medio_horas
FROM feeder_asset_health GROUP BY regional
