-- uses: decode_grid_events
SELECT campo, nulos,
       CASE WHEN total = 0 THEN NULL ELSE nulos / total * 100 END AS pct_nulos,
       CASE WHEN nulos = 0 THEN 'ok' ELSE 'warn' END AS status
FROM (
    SELECT 'evento_id' AS campo, count(*) FILTER (WHERE evento_id IS NULL) AS nulos, count(*) AS total FROM decode_grid_events
    UNION ALL SELECT 'tipo_evento', count(*) FILTER (WHERE tipo_evento IS NULL), count(*) FROM decode_grid_events
    UNION ALL SELECT 'severidade', count(*) FILTER (WHERE severidade IS NULL), count(*) FROM decode_grid_events
    UNION ALL SELECT 'subestacao_id', count(*) FILTER (WHERE subestacao_id IS NULL), count(*) FROM decode_grid_events
    UNION ALL SELECT 'alimentador_id', count(*) FILTER (WHERE alimentador_id IS NULL), count(*) FROM decode_grid_events
    UNION ALL SELECT 'timestamp_evento', count(*) FILTER (WHERE timestamp_evento IS NULL), count(*) FROM decode_grid_events
) AS n
