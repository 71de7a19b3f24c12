"""Message and table schemas of the grid feeds.

The two message schemas are declared once, all fields nullable, so that a
missing or damaged field decodes to null instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampType())


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Broker envelope of one delivered message.
ENVELOPE_SCHEMA = _struct([
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", L), ("timestamp", TS),
])

# The 27 fields of a grid event message, in wire order.
GRID_EVENT_FIELDS = [
    ("evento_id", S), ("tipo_evento", S), ("severidade", S), ("status", S),
    ("subestacao_id", S), ("subestacao_nome", S), ("alimentador_id", S), ("alimentador_nome", S),
    ("equipamento_id", S), ("tipo_equipamento", S), ("regional", S), ("municipio", S),
    ("tensao_kv", D), ("corrente_a", D), ("potencia_mw", D), ("fator_potencia", D),
    ("clientes_afetados", I), ("classe_interrupcao", S), ("duracao_estimada_min", I),
    ("temperatura_c", D), ("umidade_pct", D), ("precipitacao_mm", D), ("velocidade_vento_kmh", D),
    ("timestamp_evento", S), ("timestamp_ingestao", S), ("fonte_sistema", S), ("versao_schema", S),
]
GRID_EVENT_SCHEMA = _struct(GRID_EVENT_FIELDS)

# The 28 fields of a meter reading message, in wire order.
METER_READING_FIELDS = [
    ("leitura_id", S), ("medidor_id", S), ("cliente_id", S), ("tipo_medidor", S),
    ("alimentador_id", S), ("subestacao_id", S), ("regional", S), ("municipio", S),
    ("latitude", D), ("longitude", D), ("kwh_ativo", D), ("kwh_reativo", D), ("kw_demanda", D),
    ("tensao_v", D), ("corrente_a", D), ("fator_potencia", D),
    ("num_interrupcoes", I), ("duracao_interrupcao_min", I),
    ("tensao_minima_v", D), ("tensao_maxima_v", D),
    ("is_leitura_estimada", B), ("is_anomalia_consumo", B), ("is_tensao_critica", B),
    ("is_possivel_fraude", B),
    ("timestamp_leitura", S), ("timestamp_ingestao", S), ("fonte_sistema", S), ("versao_schema", S),
]
METER_READING_SCHEMA = _struct(METER_READING_FIELDS)

# Delivery lineage copied from the envelope onto every decoded row.
LINEAGE_FIELDS = [
    ("_kafka_key", S), ("_kafka_partition", I), ("_kafka_offset", L),
    ("_kafka_timestamp", TS), ("_kafka_topic", S),
]
# Stamped by the raw ingest.
INGEST_FIELDS = [
    ("_ingest_timestamp", TS), ("_batch_id", L), ("_ano", I), ("_mes", I), ("_dia", I),
]

# The 17 fields of an alarm message, in wire order.
ALARM_FIELDS = [
    ("alarme_id", S), ("tipo_alarme", S), ("severidade", S), ("descricao", S),
    ("subestacao_id", S), ("alimentador_id", S), ("equipamento_id", S),
    ("valor_medido", D), ("valor_limite", D), ("unidade", S), ("acao_recomendada", S),
    ("requer_desligamento", B), ("timestamp_alarme", S), ("timestamp_ingestao", S),
    ("evento_id_origem", S), ("fonte_sistema", S), ("versao_schema", S),
]
ALARM_SCHEMA = _struct(ALARM_FIELDS)


def names(fields) -> list[str]:
    return [n for n, _ in fields]


DECODED_EVENT_COLUMNS = names(GRID_EVENT_FIELDS) + names(LINEAGE_FIELDS)
DECODED_READING_COLUMNS = names(METER_READING_FIELDS) + names(LINEAGE_FIELDS)
RAW_EVENT_COLUMNS = DECODED_EVENT_COLUMNS + names(INGEST_FIELDS)
RAW_READING_COLUMNS = DECODED_READING_COLUMNS + names(INGEST_FIELDS)
RAW_EVENT_SCHEMA = _struct(GRID_EVENT_FIELDS + LINEAGE_FIELDS + INGEST_FIELDS)
RAW_READING_SCHEMA = _struct(METER_READING_FIELDS + LINEAGE_FIELDS + INGEST_FIELDS)

# Raw tables are partitioned by broker day and substation.
RAW_PARTITIONS = ["_ano", "_mes", "_dia", "subestacao_id"]

# Columns a curated event row adds after the raw ones.
CURATED_EVENT_EXTRA = [
    "ts_evento", "ts_ingestao", "se_capacidade_mva", "se_tensao_kv", "se_idade_anos",
    "se_latitude", "se_longitude", "duracao_interrupcao_min", "is_evento_climatico",
    "classe_aneel", "score_criticidade", "faixa_criticidade", "hora_evento", "dia_semana",
    "periodo_dia", "silver_processado_em", "versao_silver",
]
CURATED_EVENT_COLUMNS = RAW_EVENT_COLUMNS + CURATED_EVENT_EXTRA
CURATED_EVENT_PARTITIONS = ["_ano", "_mes", "regional"]

CURATED_READING_EXTRA = [
    "ts_leitura", "intervalo_real_min", "delta_kwh", "delta_kwh_ajustado", "is_delta_negativo",
    "tensao_nominal_v", "classe_tensao_aneel", "desvio_tensao_pct", "score_anomalia",
    "faixa_anomalia", "score_fraude", "is_suspeita_fraude", "nivel_suspeita", "hora_leitura",
    "dia_semana", "mes_leitura", "periodo_dia", "classe_fp", "silver_processado_em",
    "versao_silver",
]
CURATED_READING_COLUMNS = RAW_READING_COLUMNS + CURATED_READING_EXTRA
CURATED_READING_PARTITIONS = ["_ano", "_mes", "subestacao_id"]
