-- uses: regulated_outages, curate_meter_readings
SELECT alimentador_id, l.s AS subestacao_id, l.r AS regional, l.m AS municipio, num_interrupcoes,
       soma_clientes_afetados, kw_por_cliente, demanda_medida,
       round(CAST(e AS DOUBLE)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS enf_kwh,
       round(CAST(e * CAST(0.65 AS DECIMAL(10,4)) AS DOUBLE)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE
           AS enf_receita_perdida_rs,
       round(CAST(e_fixo AS DOUBLE)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS enf_kwh_fixo
FROM (
    SELECT o.alimentador_id,
        first({'s': o.subestacao_id, 'r': o.regional, 'm': o.municipio}
              ORDER BY o.subestacao_id NULLS FIRST, o.regional NULLS FIRST, o.municipio NULLS FIRST) AS l,
        count(*) AS num_interrupcoes,
        CAST(sum(o.clientes_afetados) AS BIGINT) AS soma_clientes_afetados,
        max(coalesce(d.kw, 0.5)) AS kw_por_cliente,
        bool_or(d.kw IS NOT NULL) AS demanda_medida,
        sum(CAST(o.clientes_afetados * (o.duracao_interrupcao_min / 60) * coalesce(d.kw, 0.5) AS DECIMAL(30,8))) AS e,
        sum(CAST(o.clientes_afetados * (o.duracao_interrupcao_min / 60) * 0.5 AS DECIMAL(30,8))) AS e_fixo
    FROM regulated_outages AS o
    LEFT JOIN (
        SELECT alimentador_id,
               CAST(sum(CAST(kw_demanda AS DECIMAL(30,8))) AS DOUBLE) / count(kw_demanda) AS kw
        FROM curate_meter_readings GROUP BY alimentador_id
    ) AS d ON d.alimentador_id = o.alimentador_id
    GROUP BY o.alimentador_id
) AS g
