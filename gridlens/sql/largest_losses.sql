-- uses: feeder_commercial_losses
SELECT alimentador_id, regional, municipio, leituras_suspeitas, pct_suspeitas, kwh_estimado_desviado,
       receita_perdida_fraude_rs, enf_kwh, enf_receita_perdida_rs, total_perda_estimada_rs, nivel_risco_perda
FROM feeder_commercial_losses
ORDER BY total_perda_estimada_rs DESC NULLS LAST, alimentador_id NULLS FIRST
LIMIT 10
