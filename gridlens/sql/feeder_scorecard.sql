-- uses: continuity_kpis_monthly, feeder_asset_health, feeder_commercial_losses
SELECT f.id AS alimentador_id, f.subestacao_id, f.tipo_area, f.num_clientes,
       k.ano AS ultimo_ano, k.mes AS ultimo_mes, k.dec_horas, k.fec_vezes, k.semaforo_dec,
       coalesce(v.meses, 0) AS meses_em_violacao, h.indice_saude, h.classificacao_saude,
       l.total_perda_estimada_rs, l.nivel_risco_perda
FROM feeders AS f
LEFT JOIN (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY alimentador_id ORDER BY ano DESC, mes DESC) AS rn
        FROM continuity_kpis_monthly WHERE ano IS NOT NULL AND alimentador_id IS NOT NULL
    ) AS r WHERE rn = 1
) AS k ON k.alimentador_id = f.id
LEFT JOIN (
    SELECT alimentador_id, count(*) FILTER (WHERE violacao_alguma) AS meses
    FROM continuity_kpis_monthly WHERE ano IS NOT NULL GROUP BY alimentador_id
) AS v ON v.alimentador_id = f.id
LEFT JOIN feeder_asset_health AS h ON h.alimentador_id = f.id
LEFT JOIN feeder_commercial_losses AS l ON l.alimentador_id = f.id
