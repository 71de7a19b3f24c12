-- uses: fraud_losses_by_feeder, energy_not_supplied
SELECT *,
    CASE WHEN total_perda_estimada_rs >= 50000 THEN 'CRITICO' WHEN total_perda_estimada_rs >= 10000 THEN 'ALTO'
         WHEN total_perda_estimada_rs >= 1000 THEN 'MEDIO' ELSE 'BAIXO' END AS nivel_risco_perda,
    '1.0.0' AS versao_gold
FROM (
    SELECT f.*,
        CAST(coalesce(e.num_interrupcoes, 0) AS BIGINT) AS num_interrupcoes,
        CAST(coalesce(e.soma_clientes_afetados, 0) AS BIGINT) AS soma_clientes_afetados,
        e.duracao_media_min,
        CASE WHEN e.alimentador_id IS NULL THEN 0.0 ELSE e.enf_kwh END AS enf_kwh,
        CASE WHEN e.alimentador_id IS NULL THEN 0.0 ELSE e.enf_receita_perdida_rs END AS enf_receita_perdida_rs,
        round((f.receita_perdida_fraude_rs
               + CASE WHEN e.alimentador_id IS NULL THEN 0.0 ELSE e.enf_receita_perdida_rs END)
              ::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS total_perda_estimada_rs
    FROM fraud_losses_by_feeder AS f
    LEFT JOIN energy_not_supplied AS e ON e.alimentador_id = f.alimentador_id
) AS j
