-- uses: timed_readings
SELECT medidor_id, inicio AS inicio_queda, k AS leituras_antes, n - k AS leituras_depois, antes / k AS consumo_relativo_antes,
       (total - antes) / (n - k) AS consumo_relativo_depois, c AS indice_mudanca
FROM (
    SELECT *, row_number() OVER (PARTITION BY medidor_id ORDER BY c DESC, k) AS rn
    FROM (
        SELECT *, (antes - k * total / n) / (s * sqrt(n)) AS c
        FROM (
            SELECT medidor_id, row_number() OVER w AS k, lead(ts_leitura) OVER w AS inicio, sum(r) OVER w AS antes,
                   sum(r) OVER m AS total, count(*) OVER m AS n, stddev_samp(r) OVER m AS s, max(r) OVER m > min(r) OVER m AS varia
            FROM (
                SELECT *, CASE WHEN usual = 0 THEN 0 ELSE kwh_ativo / usual END AS r
                FROM (
                    SELECT *, avg(kwh_ativo) OVER (PARTITION BY tipo_medidor, hour(ts_leitura)) AS usual
                    FROM timed_readings WHERE kwh_ativo IS NOT NULL
                ) AS u
            ) AS rel
            WINDOW m AS (PARTITION BY medidor_id),
                   w AS (PARTITION BY medidor_id ORDER BY ts_leitura, leitura_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
        ) AS sums WHERE k < n AND varia
    ) AS scored
) AS ranked WHERE rn = 1 AND c >= 1.52
