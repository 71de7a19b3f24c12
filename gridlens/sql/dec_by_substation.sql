-- uses: continuity_kpis_monthly
SELECT subestacao_id, regional, sum(dec_horas) AS dec_acumulado
FROM continuity_kpis_monthly GROUP BY 1, 2
