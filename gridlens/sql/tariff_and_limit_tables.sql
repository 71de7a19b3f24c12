-- uses: regulated_outages, curate_meter_readings, continuity_kpis_monthly
SELECT alimentador_id, ano, mes, tipo_area, dec_horas, limite_dec_horas, dec_horas > limite_dec_horas AS violacao_dec,
       fec_vezes, limite_fec_vezes, fec_vezes > limite_fec_vezes AS violacao_fec, receita_perdida_fraude_rs, enf_receita_perdida_rs
FROM (
    SELECT *,
        (SELECT arg_max(l.limite_dec_horas, (l.valida_de, l.id)) FROM continuity_limits l
         WHERE l.tipo_area = m.tipo_area AND l.valida_de <= make_date(m.ano, m.mes, 1)) AS limite_dec_horas,
        (SELECT arg_max(l.limite_fec_vezes, (l.valida_de, l.id)) FROM continuity_limits l
         WHERE l.tipo_area = m.tipo_area AND l.valida_de <= make_date(m.ano, m.mes, 1)) AS limite_fec_vezes
    FROM (
        SELECT alimentador_id, ano, mes, max(dec) AS dec_horas, max(fec) AS fec_vezes,
               coalesce(sum(fraude), 0) AS receita_perdida_fraude_rs, coalesce(sum(enf), 0) AS enf_receita_perdida_rs,
               CASE WHEN right(alimentador_id, 4) IN ('AL01', 'AL02', 'AL03') THEN 'URBANA'
                    WHEN right(alimentador_id, 4) IN ('AL04', 'AL05') THEN 'SUBURBANA' ELSE 'RURAL' END AS tipo_area
        FROM (
            SELECT alimentador_id, CAST(year(ts_leitura) AS INTEGER) AS ano, CAST(month(ts_leitura) AS INTEGER) AS mes,
                   NULL::DOUBLE AS dec, NULL::DOUBLE AS fec, NULL::DOUBLE AS enf,
                   CASE WHEN is_suspeita_fraude THEN delta_kwh_ajustado * 0.5 * coalesce(
                       (SELECT arg_max(t.tarifa_rs_kwh, (t.valida_de, t.id)) FROM tariffs t
                        WHERE t.tipo_medidor = r.tipo_medidor AND t.valida_de <= CAST(r.ts_leitura AS DATE)),
                       (SELECT arg_max(t.tarifa_rs_kwh, (t.valida_de, t.id)) FROM tariffs t
                        WHERE t.tipo_medidor = 'MEDIA' AND t.valida_de <= CAST(r.ts_leitura AS DATE)), 0.65) END AS fraude
            FROM curate_meter_readings r
            UNION ALL BY NAME
            SELECT alimentador_id, CAST(year(ts_evento) AS INTEGER) AS ano, CAST(month(ts_evento) AS INTEGER) AS mes,
                   clientes_afetados * duracao_interrupcao_min / 60 * 0.5 * coalesce(
                       (SELECT arg_max(t.tarifa_rs_kwh, (t.valida_de, t.id)) FROM tariffs t
                        WHERE t.tipo_medidor = 'MEDIA' AND t.valida_de <= CAST(o.ts_evento AS DATE)), 0.65) AS enf
            FROM regulated_outages o
            UNION ALL BY NAME
            SELECT alimentador_id, ano, mes, dec_horas AS dec, fec_vezes AS fec FROM continuity_kpis_monthly
        ) AS u
        WHERE ano IS NOT NULL
        GROUP BY 1, 2, 3
    ) AS m
) AS j
