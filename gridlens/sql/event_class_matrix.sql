-- uses: curate_grid_events
SELECT * FROM (
    SELECT regional, classe_aneel, faixa_criticidade, count(*) AS total,
        CAST(sum(clientes_afetados) AS BIGINT) AS clientes_afetados,
        round((CAST(sum(CAST(score_criticidade AS DECIMAL(30,8))) AS DOUBLE) / count(score_criticidade))
              ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS score_medio,
        count(*) FILTER (WHERE is_evento_climatico) AS eventos_climaticos
    FROM curate_grid_events GROUP BY 1, 2, 3
) AS g
ORDER BY clientes_afetados DESC NULLS LAST, regional NULLS FIRST, classe_aneel NULLS FIRST,
         faixa_criticidade NULLS FIRST
LIMIT 20
