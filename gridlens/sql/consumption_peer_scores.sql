-- uses: reading_scores
SELECT leitura_id, alimentador_id, tipo_medidor, delta_kwh_ajustado, media_kwh_alim,
       stddev_kwh_alim, z_score_consumo, score_anomalia, faixa_anomalia
FROM reading_scores
