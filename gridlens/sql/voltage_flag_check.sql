-- uses: reading_quality
SELECT tipo_medidor, count(*) AS leituras,
       count(*) FILTER (WHERE is_tensao_critica) AS sinalizadas,
       count(*) FILTER (WHERE NOT in_range) AS fora_da_faixa,
       count(*) FILTER (WHERE is_tensao_critica IS NULL OR is_tensao_critica <> (NOT in_range)) AS divergentes
FROM (
    SELECT *, tensao_v >= tensao_nominal_v * 0.95 AND tensao_v <= tensao_nominal_v * 1.05 AS in_range
    FROM reading_quality WHERE tensao_v IS NOT NULL
) AS r
GROUP BY tipo_medidor
