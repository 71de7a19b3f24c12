-- uses: monthly_outage_totals, customers_per_feeder
SELECT *,
    violacao_dec OR violacao_fec AS violacao_alguma,
    CASE WHEN pct_limite_dec >= 100 THEN 'VERMELHO' WHEN pct_limite_dec >= 80 THEN 'AMARELO' ELSE 'VERDE' END
        AS semaforo_dec,
    CASE WHEN pct_limite_fec >= 100 THEN 'VERMELHO' WHEN pct_limite_fec >= 80 THEN 'AMARELO' ELSE 'VERDE' END
        AS semaforo_fec,
    '1.0.0' AS versao_gold
FROM (
    SELECT *,
        round((dec_horas * 60)::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS dec_minutos,
        round((dec_horas / limite_dec_horas * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS pct_limite_dec,
        round((fec_vezes / limite_fec_vezes * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS pct_limite_fec,
        dec_horas > limite_dec_horas AS violacao_dec,
        fec_vezes > limite_fec_vezes AS violacao_fec
    FROM (
        SELECT t.alimentador_id, t.subestacao_id, t.regional, t.municipio, t.ano, t.mes, tipo_area,
            t.num_interrupcoes, t.duracao_media_horas, t.duracao_max_horas, t.interrupcoes_climaticas,
            t.score_criticidade_medio, cc AS total_clientes_conjunto,
            CASE WHEN cc = 0 THEN NULL
                 ELSE round((t.soma_client_horas / cc)::DOUBLE::VARCHAR::DECIMAL(38,20), 4)::DOUBLE END AS dec_horas,
            CASE WHEN cc = 0 THEN NULL
                 ELSE round((t.soma_clientes / cc)::DOUBLE::VARCHAR::DECIMAL(38,20), 4)::DOUBLE END AS fec_vezes,
            CASE tipo_area WHEN 'URBANA' THEN 8.0 WHEN 'SUBURBANA' THEN 12.0 ELSE 16.0 END::DOUBLE AS limite_dec_horas,
            CASE tipo_area WHEN 'URBANA' THEN 6.0 WHEN 'SUBURBANA' THEN 9.0 ELSE 10.0 END::DOUBLE AS limite_fec_vezes
        FROM (
            SELECT m.*, coalesce(c.total_clientes_conjunto, 1000) AS cc,
                CASE WHEN suffix(m.alimentador_id, 'AL01') OR suffix(m.alimentador_id, 'AL02')
                          OR suffix(m.alimentador_id, 'AL03') THEN 'URBANA'
                     WHEN suffix(m.alimentador_id, 'AL04') OR suffix(m.alimentador_id, 'AL05') THEN 'SUBURBANA'
                     ELSE 'RURAL' END AS tipo_area
            FROM monthly_outage_totals AS m
            LEFT JOIN customers_per_feeder AS c ON c.alimentador_id = m.alimentador_id
        ) AS t
    ) AS k
) AS v
