SELECT se_id, se_nome, se_regional, se_municipio, se_latitude, se_longitude, se_tensao_kv,
       se_capacidade_mva, se_ano_instalacao,
       CAST(2026 - se_ano_instalacao AS INTEGER) AS se_idade_anos
FROM substations
