-- uses: timed_readings
-- Lists every quarter hour between two known ones that are near enough.
SELECT medidor_id, CAST(make_timestamp(q * 900000000) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Sao_Paulo' AS DATE) AS dia,
       count(*) FILTER (WHERE NOT estimado) AS intervalos_medidos, count(*) FILTER (WHERE estimado) AS intervalos_estimados,
       coalesce(sum(kwh) FILTER (WHERE NOT estimado), 0.0) AS kwh_medido, coalesce(sum(kwh) FILTER (WHERE estimado), 0.0) AS kwh_estimado
FROM (
    WITH known AS (
        SELECT medidor_id, CAST(floor((epoch_us(ts_leitura) + 450000000) / 900000000) AS BIGINT) AS q, sum(kwh_ativo) AS kwh
        FROM timed_readings WHERE kwh_ativo IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT *, lead(q) OVER w AS q2, lead(kwh) OVER w AS kwh2 FROM known WINDOW w AS (PARTITION BY medidor_id ORDER BY q)
    )
    SELECT medidor_id, q, kwh, false AS estimado FROM known
    UNION ALL
    SELECT medidor_id, q + i AS q, kwh + (kwh2 - kwh) * i / (q2 - q) AS kwh, true AS estimado
    FROM (SELECT *, unnest(range(1, q2 - q)) AS i FROM pairs WHERE q2 - q - 1 BETWEEN 1 AND 96) AS u
) AS both_kinds GROUP BY ALL
