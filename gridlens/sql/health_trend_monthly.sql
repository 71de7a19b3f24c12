-- uses: curate_grid_events
SELECT alimentador_id, ano, mes, subestacao_id, regional, municipio, total_falhas, eventos_criticos, mttr_min,
       total_clientes_afetados, mtbf_horas, indice_saude,
       CASE WHEN indice_saude <= 30 THEN 'CRITICO' WHEN indice_saude <= 60 THEN 'ATENCAO' ELSE 'NORMAL' END
           AS classificacao_saude,
       CASE WHEN ano IS NOT NULL THEN round((indice_saude - lag(indice_saude) OVER (
                PARTITION BY alimentador_id, ano IS NULL ORDER BY ano, mes))::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE
       END AS variacao_indice
FROM (
    SELECT *,
        round((
            CASE WHEN total_falhas IS NULL THEN 0.0 ELSE round(greatest(0.0, 30.0 - total_falhas / 50 * 30)
                 ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END
          + CASE WHEN mttr_min IS NULL THEN 0.0 ELSE round(greatest(0.0, 25.0 - mttr_min / 240 * 25)
                 ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END
          + CASE WHEN eventos_criticos IS NULL THEN 0.0 ELSE round(greatest(0.0, 20.0 - eventos_criticos / 20 * 20)
                 ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END
          + round(least(15.0, mtbf_horas / 24 * 15)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE
          + CASE WHEN total_clientes_afetados IS NULL THEN 0.0 ELSE round(greatest(0.0,
                 10.0 - total_clientes_afetados / 50000 * 10)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE END
        )::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS indice_saude
    FROM (
      SELECT *,
        CASE WHEN ano IS NULL THEN 0.0 ELSE round((CASE WHEN gaps > 0 THEN gap_seconds / 3600 / gaps
             ELSE (epoch(make_date(ano, mes, 1) + INTERVAL 1 MONTH) - coalesce(
                 max(last_failure) OVER (PARTITION BY alimentador_id, ano IS NULL ORDER BY ano, mes
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 epoch(make_date(ano, mes, 1)::TIMESTAMP))) / 3600 END)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE
        END AS mtbf_horas
      FROM (
        SELECT alimentador_id, CAST(year(ts_evento) AS INTEGER) AS ano, CAST(month(ts_evento) AS INTEGER) AS mes,
            first({'s': subestacao_id, 'r': regional, 'm': municipio}
                  ORDER BY subestacao_id NULLS FIRST, regional NULLS FIRST, municipio NULLS FIRST).s AS subestacao_id,
            first({'s': subestacao_id, 'r': regional, 'm': municipio}
                  ORDER BY subestacao_id NULLS FIRST, regional NULLS FIRST, municipio NULLS FIRST).r AS regional,
            first({'s': subestacao_id, 'r': regional, 'm': municipio}
                  ORDER BY subestacao_id NULLS FIRST, regional NULLS FIRST, municipio NULLS FIRST).m AS municipio,
            count(*) AS total_falhas,
            count(*) FILTER (WHERE severidade = 'CRITICO') AS eventos_criticos,
            CAST(sum(CAST(duracao_interrupcao_min AS DECIMAL(30,8))) AS DOUBLE) / count(duracao_interrupcao_min)
                AS mttr_min,
            CAST(sum(clientes_afetados) AS BIGINT) AS total_clientes_afetados,
            sum(gap) AS gap_seconds, count(gap) AS gaps,
            max(floor(epoch_us(ts_evento) / 1000000)) FILTER (WHERE tipo_evento = 'FALHA_EQUIPAMENTO') AS last_failure
        FROM (
            SELECT *, CASE WHEN tipo_evento = 'FALHA_EQUIPAMENTO' AND ts_evento IS NOT NULL THEN
                floor(epoch_us(ts_evento) / 1000000) - floor(epoch_us(lag(ts_evento) OVER (
                    PARTITION BY alimentador_id, tipo_evento = 'FALHA_EQUIPAMENTO' AND ts_evento IS NOT NULL
                    ORDER BY ts_evento, evento_id NULLS FIRST)) / 1000000) END AS gap
            FROM curate_grid_events
            WHERE tipo_evento IN ('FALHA_EQUIPAMENTO', 'INTERRUPCAO_INICIO', 'RELIGAMENTO_AUTOMATICO',
                                  'ALARME_SOBRECARGA', 'ALARME_TEMPERATURA')
        ) AS f
        GROUP BY 1, 2, 3
      ) AS m
    ) AS g
) AS h
