-- uses: curate_meter_readings
SELECT alimentador_id, l.r AS regional, l.m AS municipio, suspeitas, score_medio
FROM (
    SELECT alimentador_id,
        first({'r': regional, 'm': municipio} ORDER BY regional NULLS FIRST, municipio NULLS FIRST) AS l,
        count(*) AS suspeitas,
        round((CAST(sum(CAST(score_fraude AS DECIMAL(30,8))) AS DOUBLE) / count(score_fraude))
              ::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS score_medio
    FROM curate_meter_readings WHERE is_suspeita_fraude GROUP BY alimentador_id
) AS g
ORDER BY suspeitas DESC, alimentador_id NULLS FIRST
LIMIT 5
