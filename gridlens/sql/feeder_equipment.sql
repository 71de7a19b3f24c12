SELECT f.subestacao_id, f.id AS alimentador_id, f.tipo_area, e.id AS equipamento_id, e.tipo,
       e.fabricante, e.ano_fabricacao
FROM feeders AS f
LEFT JOIN equipment AS e ON e.alimentador_id = f.id
WHERE f.subestacao_id IN (SELECT se_id FROM substations)
