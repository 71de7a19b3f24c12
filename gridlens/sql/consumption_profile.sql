-- uses: curate_meter_readings
SELECT tipo_medidor, periodo_dia,
       round((CAST(sum(CAST(delta_kwh_ajustado AS DECIMAL(30,8))) AS DOUBLE) / count(delta_kwh_ajustado))
             ::DOUBLE::VARCHAR::DECIMAL(38,20), 4)::DOUBLE AS kwh_medio,
       round((CAST(sum(CAST(kw_demanda AS DECIMAL(30,8))) AS DOUBLE) / count(kw_demanda))
             ::DOUBLE::VARCHAR::DECIMAL(38,20), 3)::DOUBLE AS demanda_media_kw,
       count(*) AS leituras
FROM curate_meter_readings GROUP BY 1, 2
