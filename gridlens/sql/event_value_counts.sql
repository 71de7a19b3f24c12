-- uses: curate_grid_events
SELECT 'classe_aneel' AS coluna, classe_aneel AS valor, count(*) AS contagem FROM curate_grid_events GROUP BY 2
UNION ALL SELECT 'faixa_criticidade', faixa_criticidade, count(*) FROM curate_grid_events GROUP BY 2
UNION ALL SELECT 'is_evento_climatico', CAST(is_evento_climatico AS VARCHAR), count(*) FROM curate_grid_events GROUP BY 2
UNION ALL SELECT 'periodo_dia', periodo_dia, count(*) FROM curate_grid_events GROUP BY 2
UNION ALL SELECT 'tipo_evento', tipo_evento, count(*) FROM curate_grid_events GROUP BY 2
