-- uses: decode_grid_events, decode_meter_readings
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN NULL ELSE (rows_before - rows_after) / rows_before * 100 END AS pct_removed
FROM (
    SELECT 'grid_events' AS table_name, count(*) AS rows_before,
           (SELECT count(*) FROM (SELECT DISTINCT evento_id FROM decode_grid_events)) AS rows_after
    FROM decode_grid_events
    UNION ALL
    SELECT 'meter_readings', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT leitura_id FROM decode_meter_readings))
    FROM decode_meter_readings
) AS a
