-- uses: decode_meter_readings
SELECT _kafka_timestamp, _kafka_partition, _kafka_offset, medidor_id, tipo_medidor, alimentador_id,
       kwh_ativo, tensao_v, is_possivel_fraude
FROM decode_meter_readings
ORDER BY _kafka_timestamp DESC, _kafka_partition DESC, _kafka_offset DESC
LIMIT 20
