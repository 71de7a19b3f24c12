"""Grid events: deduplicate, score, pair outages and build the curated event table."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import rnd
from gridlens.functions.timeparts import (day_period, epoch_seconds, parse_iso_utc, utc_day,
                                          utc_hour, utc_month, utc_weekday, utc_year)
from gridlens.operators.dedup import keep_latest
from gridlens.operators.sequence import next_match_inline
from gridlens.schemas import CURATED_EVENT_COLUMNS, DECODED_EVENT_COLUMNS

DELIVERY_ORDER = ["_kafka_timestamp", "_kafka_partition", "_kafka_offset"]


def keep_latest_events(decoded: DataFrame, keep_key: bool = False) -> DataFrame:
    """One row per ``evento_id`` (nulls one group): the latest delivery by broker
    time, then partition, then offset."""
    return keep_latest(decoded, "evento_id", DELIVERY_ORDER, keep_key=keep_key)


def substation_dimension(substations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The substation table with each substation's age in years as of ``rules.as_of_year``."""
    return substations.select(
        "se_id", "se_nome", "se_regional", "se_municipio", "se_latitude", "se_longitude",
        "se_tensao_kv", "se_capacidade_mva", "se_ano_instalacao",
        (F.lit(rules.as_of_year) - F.col("se_ano_instalacao")).cast("int").alias("se_idade_anos"))


def with_substation(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join of the substation attributes on ``subestacao_id = se_id``.

    The dimension is a fixed network table; Spark broadcasts it when its files
    are under the broadcast threshold and falls back to a shuffled join above.
    """
    dim = dimension.select(F.col("se_id").alias("_se_id"), "se_capacidade_mva", "se_tensao_kv",
                           "se_idade_anos", "se_latitude", "se_longitude")
    return (events.join(dim, events["subestacao_id"] == dim["_se_id"], "left").drop("_se_id"))


def score_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Derived event columns over decoded fields and ``se_idade_anos``, in build order."""
    ts = parse_iso_utc(F.col("timestamp_evento"))
    weather = R.is_weather_event(F.col("precipitacao_mm"), F.col("velocidade_vento_kmh"), rules)
    score = R.criticality_score(F.col("severidade"), F.col("clientes_afetados"),
                                F.col("duracao_estimada_min"), F.col("se_idade_anos"), rules)
    hour = utc_hour(F.col("ts_evento"))
    return {
        "ts_evento": ts,
        "ts_ingestao": parse_iso_utc(F.col("timestamp_ingestao")),
        "is_evento_climatico": weather,
        "classe_aneel": R.regulatory_class(F.col("tipo_evento"), F.col("is_evento_climatico"), rules),
        "score_criticidade": score,
        "faixa_criticidade": R.criticality_band(F.col("score_criticidade"), rules),
        "hora_evento": hour,
        "dia_semana": utc_weekday(F.col("ts_evento")),
        "periodo_dia": day_period(F.col("hora_evento")),
    }


def apply_columns(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    for name, expr in cols.items():
        df = df.withColumn(name, expr)
    return df


def score_events(latest: DataFrame, substations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parsed times, weather flag, regulatory class, criticality and calendar of each event."""
    dim = substation_dimension(substations, rules)
    scored = apply_columns(with_substation(latest, dim), score_columns(rules))
    return scored.select("evento_id", "ts_evento", "ts_ingestao", "se_idade_anos",
                         "is_evento_climatico", "classe_aneel", "score_criticidade",
                         "faixa_criticidade", "hora_evento", "dia_semana", "periodo_dia")


def with_outage_match(events: DataFrame, rules: Rules = DEFAULT_RULES, key: str = "alimentador_id") -> DataFrame:
    """Every event, outage starts with ``evento_id_fim``, ``ts_fim`` and ``duracao_real_min``.

    ``events`` carries ``evento_id``, ``tipo_evento``, ``alimentador_id`` and
    ``ts_evento``.  A start takes the earliest outage end on its feeder at or
    after it within the tolerance (whole seconds); several starts may share an
    end.  One shuffle by (feeder, six-hour bucket); other rows pass through.
    Another ``key`` may set apart rows that must not meet.
    """
    t = F.col("tipo_evento")
    matched = next_match_inline(events, key=key, ts="ts_evento", row_id="evento_id",
                                is_left=t == rules.outage_start, is_right=t == rules.outage_end,
                                tolerance_s=rules.pairing_tolerance_s)
    gap = epoch_seconds(F.col("ts_fim")) - epoch_seconds(F.col("ts_evento"))
    return matched.withColumnsRenamed({"match_id": "evento_id_fim", "match_ts": "ts_fim"}).withColumn(
        "duracao_real_min", rnd(gap / 60.0, 1))


def pair_outages(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each outage start with the earliest outage end on its feeder within the tolerance."""
    starts = with_outage_match(events.select("evento_id", "tipo_evento", "alimentador_id", "ts_evento"),
                               rules).filter(F.col("tipo_evento") == rules.outage_start)
    return starts.select("evento_id", "alimentador_id", F.col("ts_evento").alias("ts_inicio"),
                         "evento_id_fim", "ts_fim", "duracao_real_min")


def enrich_events(latest: DataFrame, substations: DataFrame, rules: Rules = DEFAULT_RULES,
                  pairing_key: str = "alimentador_id") -> DataFrame:
    """Deduplicated events with substation attributes, scores and outage durations."""
    scored = apply_columns(with_substation(latest, substation_dimension(substations, rules)), score_columns(rules))
    return with_outage_match(scored, rules, pairing_key).withColumn(
        "duracao_interrupcao_min", F.coalesce(F.col("duracao_real_min"), F.col("duracao_estimada_min").cast("double")))


def curate_events(raw: DataFrame, substations: DataFrame, rules: Rules = DEFAULT_RULES,
                  processed_at: Optional[Column] = None) -> DataFrame:
    """The curated event table: one row per event id, enriched and scored.

    ``raw`` holds decoded events with delivery lineage (and optionally the
    ingest stamps).  Two shuffles: by event id for deduplication, then by
    (feeder, six-hour bucket) for outage pairing; the deduplicated rows flow
    through both, so the input is read and deduplicated once.
    """
    for c in ("_ingest_timestamp", "_batch_id"):
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("timestamp" if c == "_ingest_timestamp" else "long"))
    raw = raw.select(*DECODED_EVENT_COLUMNS, "_ingest_timestamp", F.col("_batch_id").cast("long"))
    enriched = enrich_events(keep_latest_events(raw), substations, rules).withColumns({
        "_ano": utc_year(F.col("_kafka_timestamp")),
        "_mes": utc_month(F.col("_kafka_timestamp")),
        "_dia": utc_day(F.col("_kafka_timestamp")),
    })
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    out = enriched.withColumns({
        "silver_processado_em": stamp,
        "versao_silver": F.lit(rules.silver_version),
    })
    return out.select(*CURATED_EVENT_COLUMNS)


def derive_alarms(events: DataFrame, rules: Rules = DEFAULT_RULES,
                  created_at: Optional[Column] = None, carried: Sequence[str] = ()) -> DataFrame:
    """One alarm per event of alarm severity, in the 17-field alarm layout, behind any ``carried`` columns.

    The alarm id is derived from the event id, so re-deriving never changes it.
    """
    created = created_at if created_at is not None else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    sev = F.col("severidade")
    return events.filter(sev.isin(*rules.alarm_severities)).select(
        *carried,
        F.concat(F.lit("ALM-"), F.col("evento_id")).alias("alarme_id"),
        F.concat(F.lit("ALARME_"), F.col("tipo_evento")).alias("tipo_alarme"),
        sev.alias("severidade"),
        F.lit(rules.alarm_description).alias("descricao"),
        "subestacao_id", "alimentador_id", "equipamento_id",
        F.col("corrente_a").alias("valor_medido"),
        F.lit(rules.alarm_limit).cast("double").alias("valor_limite"),
        F.lit(rules.alarm_unit).alias("unidade"),
        F.lit(rules.alarm_action).alias("acao_recomendada"),
        (sev == "CRITICO").alias("requer_desligamento"),
        F.col("timestamp_evento").alias("timestamp_alarme"),
        created.alias("timestamp_ingestao"),
        F.col("evento_id").alias("evento_id_origem"),
        "fonte_sistema", "versao_schema",
    )
