-- uses: scored_events, pair_outages
SELECT e.evento_id, tipo_evento, severidade, status, subestacao_id, subestacao_nome,
       e.alimentador_id, alimentador_nome, equipamento_id, tipo_equipamento, regional, municipio,
       tensao_kv, corrente_a, potencia_mw, fator_potencia, clientes_afetados, classe_interrupcao,
       duracao_estimada_min, temperatura_c, umidade_pct, precipitacao_mm, velocidade_vento_kmh,
       timestamp_evento, timestamp_ingestao, fonte_sistema, versao_schema,
       _kafka_key, _kafka_partition, _kafka_offset, _kafka_timestamp, _kafka_topic,
       CAST(NULL AS TIMESTAMP) AS _ingest_timestamp, CAST(NULL AS BIGINT) AS _batch_id,
       CAST(year(_kafka_timestamp) AS INTEGER) AS _ano, CAST(month(_kafka_timestamp) AS INTEGER) AS _mes,
       CAST(day(_kafka_timestamp) AS INTEGER) AS _dia,
       ts_evento, ts_ingestao, se_capacidade_mva, se_tensao_kv, se_idade_anos, se_latitude, se_longitude,
       coalesce(p.duracao_real_min, CAST(duracao_estimada_min AS DOUBLE)) AS duracao_interrupcao_min,
       is_evento_climatico, classe_aneel, score_criticidade, faixa_criticidade, hora_evento,
       dia_semana, periodo_dia, CAST(NULL AS TIMESTAMP) AS silver_processado_em,
       '1.0.0' AS versao_silver
FROM scored_events AS e
LEFT JOIN pair_outages AS p
  ON p.evento_id IS NOT DISTINCT FROM e.evento_id AND e.tipo_evento = 'INTERRUPCAO_INICIO'
