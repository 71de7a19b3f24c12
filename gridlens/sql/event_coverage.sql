-- uses: decode_grid_events
SELECT CAST(sum(clientes_afetados) AS BIGINT) AS clientes_afetados_total,
       count(DISTINCT subestacao_id) AS subestacoes, count(DISTINCT alimentador_id) AS alimentadores
FROM decode_grid_events
