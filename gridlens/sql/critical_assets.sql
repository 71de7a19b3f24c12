-- uses: feeder_asset_health
SELECT alimentador_id, regional, municipio, indice_saude, total_falhas, mttr_min, mtbf_horas,
       eventos_criticos, acao_recomendada, prazo_intervencao_dias
FROM feeder_asset_health WHERE classificacao_saude = 'CRITICO'
ORDER BY indice_saude, alimentador_id NULLS FIRST
LIMIT 10
