-- uses: curate_meter_readings
SELECT leituras, deltas_negativos, suspeitas,
       CASE WHEN leituras = 0 THEN NULL ELSE deltas_negativos / leituras * 100 END AS pct_deltas_negativos,
       CASE WHEN leituras = 0 THEN NULL ELSE suspeitas / leituras * 100 END AS pct_suspeitas
FROM (
    SELECT count(*) AS leituras, count(*) FILTER (WHERE is_delta_negativo) AS deltas_negativos,
           count(*) FILTER (WHERE is_suspeita_fraude) AS suspeitas
    FROM curate_meter_readings
) AS a
