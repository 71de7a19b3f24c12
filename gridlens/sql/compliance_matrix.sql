-- uses: continuity_kpis_monthly
SELECT regional, tipo_area, semaforo_dec, count(*) AS alimentadores,
       round(avg(dec_horas)::DOUBLE::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS dec_medio_horas,
       round(avg(fec_vezes)::DOUBLE::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS fec_medio_vezes,
       round(avg(pct_limite_dec)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS uso_limite_dec_pct,
       count(*) FILTER (WHERE violacao_dec) AS violacoes_dec,
       CAST(sum(num_interrupcoes) AS BIGINT) AS total_interrupcoes,
       CAST(sum(interrupcoes_climaticas) AS BIGINT) AS interrupcoes_climaticas
FROM continuity_kpis_monthly GROUP BY 1, 2, 3
