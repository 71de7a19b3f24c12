-- uses: local_readings
SELECT cliente_id, CAST(year(dia) AS INTEGER) AS ano, CAST(month(dia) AS INTEGER) AS mes, count(*) AS leituras,
       coalesce(sum(duracao_interrupcao_min), 0) / 60 AS horas_sem_energia,
       CAST(coalesce(sum(num_interrupcoes), 0) AS BIGINT) AS interrupcoes
FROM local_readings
WHERE cliente_id IS NOT NULL AND dia IS NOT NULL
GROUP BY 1, 2, 3
