-- uses: feeder_asset_health
SELECT faixa_idade,
       round(avg(indice_saude)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS saude_media,
       round(avg(total_falhas)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE AS falhas_media,
       count(*) AS alimentadores
FROM (
    SELECT *, CASE WHEN se_idade_anos <= 15 THEN '0-15 anos' WHEN se_idade_anos <= 30 THEN '16-30 anos'
                   ELSE '31+ anos' END AS faixa_idade
    FROM feeder_asset_health
) AS b GROUP BY faixa_idade
