-- uses: continuity_kpis_monthly
SELECT alimentador_id, ano, mes, regional, municipio, tipo_area, dec_horas, dec_minutos, fec_vezes,
       limite_dec_horas, pct_limite_dec, semaforo_dec, violacao_dec, num_interrupcoes
FROM continuity_kpis_monthly
ORDER BY dec_horas DESC NULLS LAST, alimentador_id NULLS FIRST, ano NULLS FIRST, mes NULLS FIRST
LIMIT 10
