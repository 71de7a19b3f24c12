-- uses: continuity_kpis_monthly
SELECT regional, semaforo_dec, count(*) AS registros FROM continuity_kpis_monthly GROUP BY 1, 2
