-- uses: local_readings
SELECT medidor_id, CAST(year(dia) AS INTEGER) AS ano, CAST(month(dia) AS INTEGER) AS mes, count(*) AS leituras,
       count(*) - count(kwh_ativo) AS leituras_sem_energia,
       coalesce(sum(kwh_ativo), 0) AS kwh_total,
       coalesce(sum(kwh_ativo) FILTER (WHERE is_leitura_estimada), 0) AS kwh_estimado,
       coalesce(sum(kwh_ativo * tarifa), 0) AS valor_rs
FROM (
    SELECT *, coalesce(
        (SELECT arg_max(t.tarifa_rs_kwh, (t.valida_de, t.id)) FROM tariffs t WHERE t.tipo_medidor = r.tipo_medidor AND t.valida_de <= r.dia),
        (SELECT arg_max(t.tarifa_rs_kwh, (t.valida_de, t.id)) FROM tariffs t WHERE t.tipo_medidor = 'MEDIA' AND t.valida_de <= r.dia),
        0.65) AS tarifa
    FROM local_readings r
    WHERE medidor_id IS NOT NULL AND dia IS NOT NULL
) AS p
GROUP BY 1, 2, 3
