-- uses: reading_deltas
-- Peer statistics over (feeder, meter type), anomaly and fraud scores, supply quality.
SELECT *,
    score_fraude >= 50 AS is_suspeita_fraude,
    CASE WHEN score_fraude >= 70 THEN 'ALTO' WHEN score_fraude >= 50 THEN 'MEDIO'
         WHEN score_fraude >= 20 THEN 'BAIXO' ELSE 'NORMAL' END AS nivel_suspeita
FROM (
    SELECT *,
        CAST(CASE WHEN delta_kwh_ajustado < media_kwh_alim * 0.3 THEN 40 ELSE 0 END
             + CASE WHEN is_delta_negativo THEN 30 ELSE 0 END
             + CASE WHEN is_possivel_fraude THEN 20 ELSE 0 END
             + CASE WHEN score_anomalia >= 80 THEN 10 ELSE 0 END AS INTEGER) AS score_fraude
    FROM (
        SELECT *,
            CASE WHEN score_anomalia >= 80 THEN 'ALTA' WHEN score_anomalia >= 50 THEN 'MEDIA'
                 WHEN score_anomalia >= 20 THEN 'BAIXA' ELSE 'NORMAL' END AS faixa_anomalia
        FROM (
            SELECT *,
                CASE WHEN z_score_consumo >= 3 THEN 100.0
                     ELSE round((z_score_consumo / 3 * 100)::DOUBLE::VARCHAR::DECIMAL(38,20), 1)::DOUBLE
                END AS score_anomalia
            FROM (
                SELECT *,
                    CASE WHEN stddev_kwh_alim > 0
                         THEN round((abs(delta_kwh_ajustado - media_kwh_alim) / stddev_kwh_alim)
                                    ::DOUBLE::VARCHAR::DECIMAL(38,20), 2)::DOUBLE
                         ELSE 0.0 END AS z_score_consumo
                FROM (
                    SELECT *,
                        CAST(sum(CAST(delta_kwh_ajustado AS DECIMAL(30,8))) OVER p AS DOUBLE)
                            / count(delta_kwh_ajustado) OVER p AS media_kwh_alim,
                        stddev_samp(delta_kwh_ajustado) OVER p AS stddev_kwh_alim
                    FROM reading_deltas
                    WINDOW p AS (PARTITION BY alimentador_id, tipo_medidor)
                ) AS a
            ) AS b
        ) AS c
    ) AS d
) AS e
