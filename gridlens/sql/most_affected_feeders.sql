-- uses: curate_grid_events
SELECT alimentador_id, l.r AS regional, l.m AS municipio, total_eventos, total_clientes_afetados, score_medio
FROM (
    SELECT alimentador_id,
        first({'r': regional, 'm': municipio} ORDER BY regional NULLS FIRST, municipio NULLS FIRST) AS l,
        count(*) AS total_eventos, CAST(sum(clientes_afetados) AS BIGINT) AS total_clientes_afetados,
        CAST(sum(CAST(score_criticidade AS DECIMAL(30,8))) AS DOUBLE) / count(score_criticidade) AS score_medio
    FROM curate_grid_events
    WHERE tipo_evento IN ('FALHA_EQUIPAMENTO', 'INTERRUPCAO_INICIO')
    GROUP BY alimentador_id
) AS g
ORDER BY total_clientes_afetados DESC NULLS LAST, alimentador_id NULLS FIRST
LIMIT 5
