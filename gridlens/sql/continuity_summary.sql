-- uses: continuity_kpis_monthly
SELECT avg(dec_horas) AS dec_medio_horas, avg(fec_vezes) AS fec_medio_vezes, avg(dec_minutos) AS dec_medio_minutos,
       count(*) FILTER (WHERE violacao_dec) AS violacoes_dec, count(*) FILTER (WHERE violacao_fec) AS violacoes_fec,
       count(*) FILTER (WHERE violacao_alguma) AS violacoes_total, count(*) AS total_registros
FROM continuity_kpis_monthly
