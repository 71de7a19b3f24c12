-- uses: curate_grid_events
SELECT *,
    round((duracao_interrupcao_min / 60)::DOUBLE::VARCHAR::DECIMAL(38,20), 4)::DOUBLE AS duracao_horas
FROM curate_grid_events
WHERE tipo_evento IN ('INTERRUPCAO_INICIO', 'FALHA_EQUIPAMENTO')
  AND classe_aneel IN ('NAO_PLANEJADA', 'CASO_FORTUITO', 'EMERGENCIAL')
