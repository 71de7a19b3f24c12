-- uses: curate_grid_events
-- Gaps between consecutive failures taken one by one with a window.
SELECT alimentador_id,
       round(avg(gap_h)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS mtbf_horas,
       count(gap_h) AS pares_falha
FROM (
    SELECT alimentador_id,
        (floor(epoch_us(ts_evento) / 1000000)
         - floor(epoch_us(lag(ts_evento) OVER (PARTITION BY alimentador_id
                                                ORDER BY ts_evento, evento_id NULLS FIRST)) / 1000000)) / 3600
            AS gap_h
    FROM curate_grid_events
    WHERE tipo_evento = 'FALHA_EQUIPAMENTO' AND ts_evento IS NOT NULL
) AS g
GROUP BY alimentador_id
HAVING count(gap_h) >= 1
