-- uses: scored_events, pair_outages
SELECT coalesce(s.alimentador_id, e.alimentador_id) AS alimentador_id,
       coalesce(s.inicios, 0) AS inicios, coalesce(s.pareados, 0) AS inicios_pareados,
       coalesce(s.inicios, 0) - coalesce(s.pareados, 0) AS inicios_sem_fim,
       coalesce(e.fins, 0) AS fins, coalesce(u.usados, 0) AS fins_usados,
       coalesce(e.fins, 0) - coalesce(u.usados, 0) AS fins_sem_inicio,
       coalesce(u.compartilhados, 0) AS fins_compartilhados,
       s.media AS duracao_real_media_min,
       round((s.pareados / s.inicios * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS pct_pareados
FROM (
    SELECT alimentador_id, count(*) AS inicios, count(evento_id_fim) AS pareados,
           CAST(sum(CAST(duracao_real_min AS DECIMAL(30,8))) AS DOUBLE) / count(duracao_real_min) AS media
    FROM pair_outages GROUP BY alimentador_id
) AS s
FULL JOIN (
    SELECT alimentador_id, count(*) AS fins FROM scored_events WHERE tipo_evento = 'INTERRUPCAO_FIM'
    GROUP BY alimentador_id
) AS e ON e.alimentador_id IS NOT DISTINCT FROM s.alimentador_id
LEFT JOIN (
    SELECT alimentador_id, count(*) AS usados, count(*) FILTER (WHERE n > 1) AS compartilhados
    FROM (SELECT alimentador_id, evento_id_fim, count(*) AS n FROM pair_outages
          WHERE evento_id_fim IS NOT NULL GROUP BY 1, 2) AS x
    GROUP BY alimentador_id
) AS u ON u.alimentador_id IS NOT DISTINCT FROM coalesce(s.alimentador_id, e.alimentador_id)
