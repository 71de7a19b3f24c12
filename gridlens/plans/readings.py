"""Meter readings: deduplicate, difference, classify voltage, score anomalies and fraud."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import exact_mean, rnd
from gridlens.functions.timeparts import (day_period, epoch_seconds, parse_iso_utc,
                                          utc_day, utc_hour, utc_month, utc_weekday, utc_year)
from gridlens.operators.dedup import keep_latest
from gridlens.operators.sequence import previous_in_sequence
from gridlens.schemas import CURATED_READING_COLUMNS, DECODED_READING_COLUMNS

DELIVERY_ORDER = ["_kafka_timestamp", "_kafka_partition", "_kafka_offset"]


def keep_latest_readings(decoded: DataFrame) -> DataFrame:
    """One row per ``leitura_id`` (nulls one group): the latest delivery."""
    return keep_latest(decoded, "leitura_id", DELIVERY_ORDER)


def sequence_bucket(meter: Column, ts: Column, reading_id: Column, id_prefix: int = 8) -> Column:
    """Time bucket of a reading within its meter's sequence, non-decreasing in
    (time, reading id) order: (30 days, or a minute for the null meter; null time
    sorts first) then, for rows without a time, a prefix of the reading id."""
    secs = epoch_seconds(ts)
    width = F.when(meter.isNull(), F.lit(60)).otherwise(F.lit(30 * 86400))
    return F.struct(F.floor(secs / width).alias("t"),
                    F.when(ts.isNull(), F.substring(reading_id, 1, id_prefix)).alias("p"))


def consumption_deltas(latest: DataFrame, rules: Rules = DEFAULT_RULES, stage=None) -> DataFrame:
    """Per meter, in reading-time order, the interval and energy since the previous reading.

    Null times sort first and ties break on the reading id; null meter ids form
    one sequence.  Readings are sequenced per (meter, time bucket) and the
    first reading of a bucket takes the last one of the meter's previous
    non-empty bucket.  Buckets are 30 days, about 3,000 readings of a meter that
    reports every 15 minutes; the null meter, which gathers
    every damaged message and can be very large, gets minute buckets, and rows
    without a time are split by a prefix of their reading id.  No meter is
    therefore sorted by a single task.  ``stage`` is applied to the sequenced readings,
    which are read more than once.

    Where ``rules.register`` is "interval", a reading's energy is its delta.
    """
    if rules.register not in ("total", "interval"):
        raise ValueError(f"register must be total or interval, not {rules.register!r}")
    df = latest.withColumn("ts_leitura", parse_iso_utc(F.col("timestamp_leitura")))
    seq = previous_in_sequence(
        df, key="medidor_id", order=[F.col("ts_leitura"), F.col("leitura_id")],
        bucket=sequence_bucket(F.col("medidor_id"), F.col("ts_leitura"), F.col("leitura_id")),
        values=["kwh_ativo", "ts_leitura"], prefix="_prev_", stage=stage)
    prev_kwh = F.col("_prev_kwh_ativo")
    differenced = prev_kwh.isNotNull() & F.lit(rules.register == "total")
    delta = F.when(differenced, rnd(F.col("kwh_ativo") - prev_kwh, 4)).otherwise(F.col("kwh_ativo"))
    out = seq.withColumns({
        "kwh_ativo_anterior": prev_kwh,
        "ts_leitura_anterior": F.col("_prev_ts_leitura"),
        "intervalo_real_min": rnd((epoch_seconds(F.col("ts_leitura"))
                                   - epoch_seconds(F.col("_prev_ts_leitura"))) / 60.0, 1),
        "delta_kwh": delta,
    }).withColumns({
        "is_delta_negativo": F.col("delta_kwh") < 0,
        "delta_kwh_ajustado": F.when(F.col("delta_kwh") < 0, F.lit(0.0)).otherwise(F.col("delta_kwh")),
    })
    return out.drop("_prev_kwh_ativo", "_prev_ts_leitura")


def quality_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Nominal voltage, voltage class, deviation, power-factor class and calendar."""
    v = F.col("tensao_v")
    n = F.col("tensao_nominal_v")
    ts = F.col("ts_leitura")
    return {
        "tensao_nominal_v": R.nominal_voltage(F.col("tipo_medidor"), rules),
        "classe_tensao_aneel": R.voltage_class(v, n, rules),
        "desvio_tensao_pct": R.voltage_deviation_pct(v, n),
        "classe_fp": R.power_factor_class(F.col("fator_potencia"), rules),
        "hora_leitura": utc_hour(ts),
        "dia_semana": utc_weekday(ts),
        "mes_leitura": utc_month(ts),
        "periodo_dia": day_period(F.col("hora_leitura")),
    }


def classify_quality(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = latest.withColumn("ts_leitura", parse_iso_utc(F.col("timestamp_leitura")))
    return df.withColumns(quality_columns(rules))


def peer_scores(deltas: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean and sample deviation of the adjusted delta over (feeder, meter type) peers,
    the absolute z-score of each reading against them, and its anomaly score and band.

    Peer statistics are aggregated (combined map-side) to one row per group and
    joined back, rather than buffering each peer group in a window; a heavy
    feeder therefore never sits in one task.  The statistics, one row per feeder
    and meter type, are broadcast, so the readings aren't shuffled for the join.
    """
    peer = F.struct(F.col("alimentador_id").alias("a"), F.col("tipo_medidor").alias("t"))
    keyed = deltas.withColumn("_peer", peer)
    d = F.col("delta_kwh_ajustado")
    stats = keyed.groupBy("_peer").agg(exact_mean(d).alias("media_kwh_alim"),
                                       F.stddev_samp(d).alias("stddev_kwh_alim"))
    joined = keyed.join(F.broadcast(stats), on="_peer", how="left").drop("_peer")
    sd = F.col("stddev_kwh_alim")
    z = F.when(sd > 0, rnd(F.abs(d - F.col("media_kwh_alim")) / sd, 2)).otherwise(F.lit(0.0))
    return joined.withColumn("z_score_consumo", z).withColumns({
        "score_anomalia": R.anomaly_score(F.col("z_score_consumo"), rules),
    }).withColumn("faixa_anomalia", R.anomaly_band(F.col("score_anomalia"), rules))


def fraud_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    return {
        "score_fraude": R.fraud_score(F.col("delta_kwh_ajustado"), F.col("media_kwh_alim"),
                                      F.col("is_delta_negativo"), F.col("is_possivel_fraude"),
                                      F.col("score_anomalia"), rules),
    }


def score_fraud(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    out = scored.withColumns(fraud_columns(rules))
    return out.withColumns({
        "is_suspeita_fraude": F.col("score_fraude") >= rules.fraud_suspect_score,
        "nivel_suspeita": R.fraud_level(F.col("score_fraude"), rules),
    })


def enrich_readings(latest: DataFrame, rules: Rules = DEFAULT_RULES, stage=None) -> DataFrame:
    """Deltas, peer scores, fraud and quality columns on deduplicated readings.

    The deltas feed both the peer statistics and the rows they are joined
    back to; ``stage`` (for instance a persist) is applied to the sequenced readings
    below them, so that these are sorted once.
    """
    deltas = consumption_deltas(latest, rules, stage)
    return score_fraud(peer_scores(deltas, rules), rules).withColumns(quality_columns(rules))


def curate_readings(raw: DataFrame, rules: Rules = DEFAULT_RULES,
                    processed_at: Optional[Column] = None, stage=None) -> DataFrame:
    """The curated reading table: one row per reading id with deltas, voltage quality,
    anomaly, fraud and calendar columns.

    Shuffles: by reading id (deduplication), by (meter, 30 days) (deltas), by peer
    group (statistics, pre-aggregated).  The sequenced readings are read several
    times (sequence carry, peer statistics, result); ``stage`` lets the caller
    persist them so that they are deduplicated and sorted once.
    """
    for c in ("_ingest_timestamp", "_batch_id"):
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("timestamp" if c == "_ingest_timestamp" else "long"))
    raw = raw.select(*DECODED_READING_COLUMNS, "_ingest_timestamp", F.col("_batch_id").cast("long"))
    latest = keep_latest_readings(raw)
    out = enrich_readings(latest, rules, stage).withColumns({
        "_ano": utc_year(F.col("_kafka_timestamp")),
        "_mes": utc_month(F.col("_kafka_timestamp")),
        "_dia": utc_day(F.col("_kafka_timestamp")),
        "silver_processado_em": processed_at if processed_at is not None else F.current_timestamp(),
        "versao_silver": F.lit(rules.silver_version),
    })
    return out.select(*CURATED_READING_COLUMNS)
