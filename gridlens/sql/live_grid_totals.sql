-- uses: decode_grid_events
SELECT count(evento_id) AS events,
       count(*) FILTER (WHERE evento_id IS NOT NULL AND severidade IN ('CRITICO', 'ALTO')) AS alarms,
       CAST(coalesce(sum(clientes_afetados), 0) AS BIGINT) AS clientes_afetados_total,
       arg_max(tipo_evento, (_kafka_timestamp, _kafka_partition, _kafka_offset)) FILTER (WHERE evento_id IS NOT NULL)
           AS ultimo_tipo_evento,
       arg_max(alimentador_id, (_kafka_timestamp, _kafka_partition, _kafka_offset)) FILTER (WHERE evento_id IS NOT NULL)
           AS ultimo_alimentador_id,
       arg_max(municipio, (_kafka_timestamp, _kafka_partition, _kafka_offset)) FILTER (WHERE evento_id IS NOT NULL)
           AS ultimo_municipio,
       arg_max(severidade, (_kafka_timestamp, _kafka_partition, _kafka_offset)) FILTER (WHERE evento_id IS NOT NULL)
           AS ultima_severidade,
       CASE WHEN floor((epoch_us(max(_kafka_timestamp)) - epoch_us(min(_kafka_timestamp))) / 1000000) > 0
            THEN count(*) / floor((epoch_us(max(_kafka_timestamp)) - epoch_us(min(_kafka_timestamp))) / 1000000)
       END AS messages_per_second
FROM decode_grid_events
