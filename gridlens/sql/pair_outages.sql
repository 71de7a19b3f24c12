-- uses: scored_events
-- Written as a join of every start with every end of its feeder, then the earliest
-- end within six hours, so that it checks the windowed pairing independently.
SELECT s.evento_id, s.alimentador_id, s.ts_evento AS ts_inicio, m.evento_id_fim, m.ts_fim,
       round(((floor(epoch_us(m.ts_fim) / 1000000) - floor(epoch_us(s.ts_evento) / 1000000)) / 60)
             ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS duracao_real_min
FROM (SELECT * FROM scored_events WHERE tipo_evento = 'INTERRUPCAO_INICIO') AS s
LEFT JOIN (
    SELECT start_id, evento_id_fim, ts_fim
    FROM (
        SELECT st.evento_id AS start_id, en.evento_id AS evento_id_fim, en.ts_evento AS ts_fim,
               row_number() OVER (PARTITION BY st.evento_id
                                  ORDER BY en.ts_evento, en.evento_id NULLS FIRST) AS rn
        FROM (SELECT * FROM scored_events WHERE tipo_evento = 'INTERRUPCAO_INICIO') AS st
        JOIN (SELECT * FROM scored_events WHERE tipo_evento = 'INTERRUPCAO_FIM') AS en
          ON st.alimentador_id = en.alimentador_id
         AND en.ts_evento >= st.ts_evento
         AND floor(epoch_us(en.ts_evento) / 1000000) - floor(epoch_us(st.ts_evento) / 1000000) <= 21600
    ) AS c
    WHERE rn = 1
) AS m ON m.start_id IS NOT DISTINCT FROM s.evento_id
