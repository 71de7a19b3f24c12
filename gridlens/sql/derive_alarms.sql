-- uses: keep_latest_grid_events
SELECT 'ALM-' || evento_id AS alarme_id, 'ALARME_' || tipo_evento AS tipo_alarme, severidade,
       'Evento de rede com severidade elevada' AS descricao, subestacao_id, alimentador_id, equipamento_id,
       corrente_a AS valor_medido, 0.0::DOUBLE AS valor_limite, 'A' AS unidade,
       'Despachar equipe de campo para inspecao' AS acao_recomendada, severidade = 'CRITICO' AS requer_desligamento,
       timestamp_evento AS timestamp_alarme, CAST(NULL AS VARCHAR) AS timestamp_ingestao,
       evento_id AS evento_id_origem, fonte_sistema, versao_schema
FROM keep_latest_grid_events
WHERE severidade IN ('CRITICO', 'ALTO')
