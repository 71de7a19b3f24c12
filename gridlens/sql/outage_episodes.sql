-- uses: regulated_outages
SELECT alimentador_id, min(inicio) AS inicio, max(fim) AS fim,
       (epoch_us(max(fim)) - epoch_us(min(inicio))) / 6e7 AS duracao_min, count(*) AS ocorrencias,
       max(clientes_afetados) AS clientes_afetados,
       max(clientes_afetados) * (epoch_us(max(fim)) - epoch_us(min(inicio))) / 6e7 / 60 AS cliente_horas
FROM (
    SELECT *, sum(abre) OVER (PARTITION BY alimentador_id ORDER BY inicio, fim ROWS UNBOUNDED PRECEDING) AS episodio
    FROM (
        SELECT *, CASE WHEN inicio <= max(fim) OVER (PARTITION BY alimentador_id ORDER BY inicio, fim
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS abre
        FROM (
            SELECT alimentador_id, clientes_afetados, ts_evento AS inicio,
                   ts_evento + to_seconds(CAST(round(greatest(coalesce(duracao_interrupcao_min, 0), 0) * 60) AS BIGINT)) AS fim
            FROM regulated_outages
            WHERE alimentador_id IS NOT NULL AND ts_evento IS NOT NULL
        ) AS o
    ) AS a
) AS e
GROUP BY alimentador_id, episodio
