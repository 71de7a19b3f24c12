-- uses: continuity_kpis_monthly
SELECT alimentador_id, ano, mes, municipio, dec_horas, limite_dec_horas, pct_limite_dec
FROM continuity_kpis_monthly WHERE violacao_dec
