SELECT (SELECT count(*) FROM substations) AS subestacoes,
       (SELECT count(*) FROM feeders) AS alimentadores,
       (SELECT count(*) FROM equipment) AS equipamentos,
       (SELECT CAST(sum(num_clientes) AS BIGINT) FROM feeders) AS total_clientes,
       (SELECT list_sort(list(DISTINCT se_regional) FILTER (WHERE se_regional IS NOT NULL)) FROM substations)
           AS regionais
