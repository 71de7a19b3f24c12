-- uses: reading_quality
SELECT leitura_id, tensao_nominal_v, classe_tensao_aneel, desvio_tensao_pct, classe_fp, ts_leitura,
       hora_leitura, dia_semana, mes_leitura, periodo_dia
FROM reading_quality
