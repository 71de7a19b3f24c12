-- uses: failure_metrics, feeder_mtbf
SELECT *,
    CASE WHEN indice_saude <= 30 THEN 'CRITICO' WHEN indice_saude <= 60 THEN 'ATENCAO' ELSE 'NORMAL' END
        AS classificacao_saude,
    CASE WHEN indice_saude <= 30 THEN 'Substituir ou reparar os equipamentos do alimentador com urgencia'
         WHEN indice_saude <= 60 THEN 'Programar manutencao preventiva do alimentador'
         ELSE 'Manter o monitoramento de rotina' END AS acao_recomendada,
    CAST(CASE WHEN indice_saude <= 30 THEN 7 WHEN indice_saude <= 60 THEN 30 ELSE 90 END AS INTEGER)
        AS prazo_intervencao_dias,
    '1.0.0' AS versao_gold
FROM (
    SELECT *,
        round((score_frequencia + score_mttr + score_criticos + score_mtbf + score_impacto)
              ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS indice_saude
    FROM (
        SELECT f.*, coalesce(b.mtbf_horas, 0.0) AS mtbf_horas,
            CASE WHEN f.total_falhas IS NULL THEN 0.0 ELSE round(greatest(0.0, 30.0 - f.total_falhas / 50 * 30)
                 ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END AS score_frequencia,
            CASE WHEN f.mttr_min IS NULL THEN 0.0 ELSE round(greatest(0.0, 25.0 - f.mttr_min / 240 * 25)
                 ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END AS score_mttr,
            CASE WHEN f.eventos_criticos IS NULL THEN 0.0 ELSE round(greatest(0.0, 20.0 - f.eventos_criticos / 20 * 20)
                 ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END AS score_criticos,
            round(least(15.0, coalesce(b.mtbf_horas, 0.0) / 24 * 15)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE
                AS score_mtbf,
            CASE WHEN f.total_clientes_afetados IS NULL THEN 0.0
                 ELSE round(greatest(0.0, 10.0 - f.total_clientes_afetados / 50000 * 10)
                 ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END AS score_impacto
        FROM failure_metrics AS f
        LEFT JOIN feeder_mtbf AS b ON b.alimentador_id = f.alimentador_id
    ) AS s
) AS h
