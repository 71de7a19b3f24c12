-- uses: scored_events
WITH watch AS (SELECT min(ts_evento) AS a, max(ts_evento) AS b FROM scored_events),
ends AS (
    SELECT q.id, q.tipo, e.ts_evento AS ate, true AS falhou, q.ano_fabricacao FROM equipment AS q
    JOIN scored_events AS e ON e.equipamento_id = q.id AND e.tipo_evento = 'FALHA_EQUIPAMENTO' AND e.ts_evento IS NOT NULL
    UNION ALL SELECT id, tipo, (SELECT b FROM watch), false, ano_fabricacao FROM equipment
), spells AS (
    SELECT tipo, CASE WHEN 2026 - ano_fabricacao <= 15 THEN '0-15 anos' WHEN 2026 - ano_fabricacao <= 30 THEN '16-30 anos' ELSE '31+ anos' END AS faixa_idade,
           falhou, CAST(floor((epoch_us(ate) - epoch_us(coalesce(lag(ate) OVER (PARTITION BY id ORDER BY ate, falhou DESC), (SELECT a FROM watch))))
                        / 86400000000) AS INTEGER) AS dias
    FROM ends
), moments AS (SELECT DISTINCT tipo, faixa_idade, dias FROM spells WHERE falhou UNION SELECT DISTINCT tipo, faixa_idade, 0 FROM spells),
counted AS (
    SELECT m.tipo, m.faixa_idade, m.dias, count(*) FILTER (WHERE s.dias >= m.dias) AS em_risco,
           count(*) FILTER (WHERE s.dias = m.dias AND s.falhou) AS falhas
    FROM moments AS m JOIN spells AS s USING (tipo, faixa_idade) GROUP BY ALL
)
SELECT *, product(1 - falhas / em_risco) OVER (PARTITION BY tipo, faixa_idade ORDER BY dias) AS sobrevivencia FROM counted
