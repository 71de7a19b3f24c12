-- uses: decode_meter_readings
SELECT _kafka_timestamp, _kafka_partition, _kafka_offset, medidor_id, cliente_id, alimentador_id,
       municipio, kwh_ativo
FROM decode_meter_readings
WHERE is_possivel_fraude
ORDER BY _kafka_timestamp DESC, _kafka_partition DESC, _kafka_offset DESC
