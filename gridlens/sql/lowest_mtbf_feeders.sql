-- uses: feeder_mtbf
SELECT alimentador_id, mtbf_horas, pares_falha FROM feeder_mtbf
ORDER BY mtbf_horas, alimentador_id NULLS FIRST
LIMIT 5
