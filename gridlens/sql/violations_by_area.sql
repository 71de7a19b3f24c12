-- uses: continuity_kpis_monthly
SELECT tipo_area, count(*) AS total, count(*) FILTER (WHERE violacao_dec) AS violacoes_dec,
       count(*) FILTER (WHERE violacao_fec) AS violacoes_fec,
       round(avg(dec_horas)::DOUBLE::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS dec_medio,
       round(avg(fec_vezes)::DOUBLE::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS fec_medio
FROM continuity_kpis_monthly GROUP BY tipo_area
