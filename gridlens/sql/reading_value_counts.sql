-- uses: curate_meter_readings
SELECT 'classe_tensao_aneel' AS coluna, classe_tensao_aneel AS valor, count(*) AS contagem FROM curate_meter_readings GROUP BY 2
UNION ALL SELECT 'faixa_anomalia', faixa_anomalia, count(*) FROM curate_meter_readings GROUP BY 2
UNION ALL SELECT 'nivel_suspeita', nivel_suspeita, count(*) FROM curate_meter_readings GROUP BY 2
