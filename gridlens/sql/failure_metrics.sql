-- uses: curate_grid_events
SELECT alimentador_id, l.s AS subestacao_id, l.r AS regional, l.m AS municipio,
       l.c AS se_capacidade_mva, l.a AS se_idade_anos,
       total_falhas, falhas_equipamento, religamentos, alarmes_sobrecarga, alarmes_temperatura,
       total_clientes_afetados, media_clientes_por_evento, mttr_min, duracao_max_min,
       score_criticidade_medio, falhas_climaticas, falhas_tecnicas, eventos_criticos, eventos_altos
FROM (
    SELECT alimentador_id,
        first({'s': subestacao_id, 'r': regional, 'm': municipio, 'c': se_capacidade_mva, 'a': se_idade_anos}
              ORDER BY subestacao_id NULLS FIRST, regional NULLS FIRST, municipio NULLS FIRST,
                       se_capacidade_mva NULLS FIRST, se_idade_anos NULLS FIRST) AS l,
        count(*) AS total_falhas,
        count(*) FILTER (WHERE tipo_evento = 'FALHA_EQUIPAMENTO') AS falhas_equipamento,
        count(*) FILTER (WHERE tipo_evento = 'RELIGAMENTO_AUTOMATICO') AS religamentos,
        count(*) FILTER (WHERE tipo_evento = 'ALARME_SOBRECARGA') AS alarmes_sobrecarga,
        count(*) FILTER (WHERE tipo_evento = 'ALARME_TEMPERATURA') AS alarmes_temperatura,
        CAST(sum(clientes_afetados) AS BIGINT) AS total_clientes_afetados,
        CAST(sum(CAST(clientes_afetados AS DECIMAL(30,8))) AS DOUBLE) / count(clientes_afetados)
            AS media_clientes_por_evento,
        CAST(sum(CAST(duracao_interrupcao_min AS DECIMAL(30,8))) AS DOUBLE) / count(duracao_interrupcao_min)
            AS mttr_min,
        max(duracao_interrupcao_min) AS duracao_max_min,
        CAST(sum(CAST(score_criticidade AS DECIMAL(30,8))) AS DOUBLE) / count(score_criticidade)
            AS score_criticidade_medio,
        count(*) FILTER (WHERE is_evento_climatico) AS falhas_climaticas,
        count(*) FILTER (WHERE NOT is_evento_climatico) AS falhas_tecnicas,
        count(*) FILTER (WHERE severidade = 'CRITICO') AS eventos_criticos,
        count(*) FILTER (WHERE severidade = 'ALTO') AS eventos_altos
    FROM curate_grid_events
    WHERE tipo_evento IN ('FALHA_EQUIPAMENTO', 'INTERRUPCAO_INICIO', 'RELIGAMENTO_AUTOMATICO',
                          'ALARME_SOBRECARGA', 'ALARME_TEMPERATURA')
    GROUP BY alimentador_id
) AS g
