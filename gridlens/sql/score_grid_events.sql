-- uses: scored_events
SELECT evento_id, ts_evento, ts_ingestao, se_idade_anos, is_evento_climatico, classe_aneel,
       score_criticidade, faixa_criticidade, hora_evento, dia_semana, periodo_dia
FROM scored_events
