-- uses: regulated_outages
-- Compares all outages with each other, and follows the links from each one.
WITH RECURSIVE placed AS (
    SELECT row_number() OVER (ORDER BY o.evento_id) AS n, o.evento_id, o.ts_evento, o.alimentador_id, o.clientes_afetados, o.duracao_interrupcao_min,
           CASE WHEN q.id IS NULL THEN o.se_latitude ELSE q.latitude END AS lat, CASE WHEN q.id IS NULL THEN o.se_longitude ELSE q.longitude END AS lon
    FROM regulated_outages AS o LEFT JOIN equipment AS q ON q.id = o.equipamento_id
    WHERE o.is_evento_climatico AND o.ts_evento IS NOT NULL
), links AS (
    SELECT a.n AS a, b.n AS b FROM placed AS a JOIN placed AS b ON a.n != b.n AND abs(epoch_us(a.ts_evento) - epoch_us(b.ts_evento)) <= 7200000000
     AND 2 * 6371 * asin(sqrt(power(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2))) <= 50
), reached AS (
    SELECT n AS a, n AS b FROM placed UNION SELECT r.a, l.b FROM reached AS r JOIN links AS l ON l.a = r.b
), storms AS (SELECT a AS n, min(b) AS storm FROM reached GROUP BY a)
SELECT min(evento_id) AS tempestade_id, min(ts_evento) AS inicio, max(ts_evento) AS fim, count(*) AS ocorrencias,
       count(DISTINCT alimentador_id) AS alimentadores, CAST(coalesce(sum(clientes_afetados), 0) AS BIGINT) AS clientes_afetados,
       coalesce(sum(clientes_afetados * duracao_interrupcao_min / 60), 0.0) AS cliente_horas
FROM placed JOIN storms USING (n) GROUP BY storm
