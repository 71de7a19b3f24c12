-- uses: keep_latest_grid_events, substation_dimension
-- Deduplicated events with substation attributes, parsed times and every score.
SELECT *,
    CASE WHEN tipo_evento = 'MANOBRA_PLANEJADA' THEN 'PLANEJADA'
         WHEN tipo_evento = 'MANOBRA_EMERGENCIAL' THEN 'EMERGENCIAL'
         WHEN tipo_evento IN ('FALHA_EQUIPAMENTO', 'INTERRUPCAO_INICIO')
              THEN CASE WHEN is_evento_climatico THEN 'CASO_FORTUITO' ELSE 'NAO_PLANEJADA' END
         ELSE 'INFORMATIVO' END AS classe_aneel,
    CASE WHEN score_criticidade >= 70 THEN 'CRITICO' WHEN score_criticidade >= 40 THEN 'ALTO'
         WHEN score_criticidade >= 20 THEN 'MEDIO' ELSE 'BAIXO' END AS faixa_criticidade,
    CAST(hour(ts_evento) AS INTEGER) AS hora_evento,
    CAST(dayofweek(ts_evento) + 1 AS INTEGER) AS dia_semana,
    CASE WHEN hour(ts_evento) BETWEEN 0 AND 5 THEN 'MADRUGADA'
         WHEN hour(ts_evento) BETWEEN 6 AND 11 THEN 'MANHA'
         WHEN hour(ts_evento) BETWEEN 12 AND 17 THEN 'TARDE' ELSE 'NOITE' END AS periodo_dia
FROM (
    SELECT e.*, d.se_capacidade_mva, d.se_tensao_kv, d.se_idade_anos, d.se_latitude, d.se_longitude,
        make_timestamp(epoch_us(try_strptime(regexp_replace(e.timestamp_evento, 'Z$', '+00:00'),
            ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts_evento,
        make_timestamp(epoch_us(try_strptime(regexp_replace(e.timestamp_ingestao, 'Z$', '+00:00'),
            ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']))) AS ts_ingestao,
        (e.precipitacao_mm > 5 OR e.velocidade_vento_kmh > 60) AS is_evento_climatico,
        round((
            CASE e.severidade WHEN 'CRITICO' THEN 40 WHEN 'ALTO' THEN 30 WHEN 'MEDIO' THEN 15 ELSE 5 END
            + CASE WHEN e.clientes_afetados IS NULL THEN 30.0 ELSE least(30.0,
                round((e.clientes_afetados / 10000 * 30)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE) END
            + CASE WHEN e.duracao_estimada_min IS NULL THEN 20.0 ELSE least(20.0,
                round((e.duracao_estimada_min / 240 * 20)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE) END
            + CASE WHEN d.se_idade_anos IS NULL THEN 10.0 ELSE least(10.0,
                round((d.se_idade_anos / 40 * 10)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE) END
        )::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS score_criticidade
    FROM keep_latest_grid_events AS e
    LEFT JOIN substation_dimension AS d ON e.subestacao_id = d.se_id
) AS s
