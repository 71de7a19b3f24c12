-- uses: keep_latest_meter_readings, outage_episodes
SELECT alimentador_id, CAST(year(ts) AS INTEGER) AS ano, CAST(month(ts) AS INTEGER) AS mes, count(*) AS interrupcoes_medidas,
       count(*) FILTER (WHERE NOT explicada) AS interrupcoes_sem_evento,
       count(DISTINCT cliente_id) FILTER (WHERE NOT explicada) AS clientes_sem_evento,
       coalesce(sum(duracao_interrupcao_min) FILTER (WHERE NOT explicada), 0) / 60 AS horas_sem_evento
FROM (
    SELECT r.*, EXISTS (SELECT 1 FROM outage_episodes AS e WHERE e.alimentador_id = r.alimentador_id
                        AND e.inicio <= r.ts AND e.fim >= r.ts - INTERVAL 15 MINUTE) AS explicada
    FROM (
        SELECT *, make_timestamp(epoch_us(try_strptime(regexp_replace(timestamp_leitura, 'Z$', '+00:00'),
                ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts
        FROM keep_latest_meter_readings
    ) AS r
    WHERE num_interrupcoes > 0 AND alimentador_id IS NOT NULL AND ts IS NOT NULL
) AS m
GROUP BY 1, 2, 3
