-- uses: keep_latest_meter_readings
-- Compares every meter with all equipment.
SELECT medidor_id, id AS equipamento_id, tipo, km AS distancia_km, alimentador_medidor, alimentador_equipamento,
       CASE WHEN alimentador_medidor IS NOT NULL THEN alimentador_medidor IS NOT DISTINCT FROM alimentador_equipamento END AS mesmo_alimentador
FROM (
    SELECT m.medidor_id, m.alimentador_id AS alimentador_medidor, q.id, q.tipo, q.alimentador_id AS alimentador_equipamento,
           2 * 6371 * asin(sqrt(power(sin(radians(q.latitude - m.latitude) / 2), 2)
               + cos(radians(m.latitude)) * cos(radians(q.latitude)) * power(sin(radians(q.longitude - m.longitude) / 2), 2))) AS km,
           row_number() OVER (PARTITION BY m.medidor_id ORDER BY km, q.id) AS rn
    FROM (
        SELECT *, row_number() OVER (PARTITION BY medidor_id ORDER BY ts DESC NULLS LAST, leitura_id DESC NULLS LAST) AS last
        FROM (
            SELECT *, try_strptime(regexp_replace(timestamp_leitura, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AS ts
            FROM keep_latest_meter_readings
            WHERE medidor_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        ) AS t
    ) AS m CROSS JOIN equipment AS q WHERE m.last = 1
) AS pairs WHERE rn = 1
