-- uses: keep_latest_grid_events, keep_latest_meter_readings
SELECT source, alimentador_id, label_sets, "rows", l.s AS kept_subestacao_id, l.r AS kept_regional,
       l.m AS kept_municipio
FROM (
    SELECT 'events' AS source, alimentador_id,
        count(DISTINCT {'s': subestacao_id, 'r': regional, 'm': municipio}) AS label_sets,
        count(*) AS "rows",
        first({'s': subestacao_id, 'r': regional, 'm': municipio}
              ORDER BY subestacao_id NULLS FIRST, regional NULLS FIRST, municipio NULLS FIRST) AS l
    FROM keep_latest_grid_events WHERE alimentador_id IS NOT NULL GROUP BY alimentador_id
    UNION ALL
    SELECT 'readings', alimentador_id,
        count(DISTINCT {'s': subestacao_id, 'r': regional, 'm': municipio}),
        count(*),
        first({'s': subestacao_id, 'r': regional, 'm': municipio}
              ORDER BY subestacao_id NULLS FIRST, regional NULLS FIRST, municipio NULLS FIRST)
    FROM keep_latest_meter_readings WHERE alimentador_id IS NOT NULL GROUP BY alimentador_id
) AS g
WHERE label_sets > 1
