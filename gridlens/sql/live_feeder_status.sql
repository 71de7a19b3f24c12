-- uses: decode_grid_events
SELECT alimentador_id, sem_energia, ultimo_inicio, ultimo_fim,
       CASE WHEN sem_energia THEN clientes END AS clientes_afetados
FROM (
    SELECT alimentador_id, max(ts) FILTER (WHERE inicio) AS ultimo_inicio, max(ts) FILTER (WHERE NOT inicio) AS ultimo_fim,
           coalesce(ultimo_inicio > coalesce(ultimo_fim, TIMESTAMP '0001-01-01'), false) AS sem_energia,
           max(clientes_afetados) FILTER (WHERE inicio AND ts = ultimo) AS clientes
    FROM (
        SELECT *, max(ts) FILTER (WHERE inicio) OVER (PARTITION BY alimentador_id) AS ultimo
        FROM (
            SELECT alimentador_id, clientes_afetados, tipo_evento = 'INTERRUPCAO_INICIO' AS inicio,
                   make_timestamp(epoch_us(try_strptime(regexp_replace(timestamp_evento, 'Z$', '+00:00'),
                       ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts
            FROM decode_grid_events
            WHERE tipo_evento IN ('INTERRUPCAO_INICIO', 'INTERRUPCAO_FIM') AND alimentador_id IS NOT NULL
        ) AS e
        WHERE ts IS NOT NULL
    ) AS w
    GROUP BY alimentador_id
) AS f
