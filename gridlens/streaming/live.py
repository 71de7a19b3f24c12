"""Running totals over the feed streams for a live operations panel.

Totals are one streaming aggregation in complete mode; its state lives in the
checkpoint, so a restarted panel continues from the committed totals instead
of recounting the feed.  After every micro-batch the current totals replace a
small result table.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions.numeric import count_true, exact_sum
from gridlens.functions.timeparts import parse_iso_utc
from gridlens.sources.tables import TableStore
from gridlens.streaming.drain import quick_checkpoints, session_settings, state_per_core, wait_until_drained


def _rate(n: Column, first: Column, last: Column) -> Column:
    """Messages per whole second between the first and last broker time; null for 0 s."""
    secs = F.floor((F.unix_micros(last) - F.unix_micros(first)) / 1_000_000)
    return F.when(secs > 0, n / secs)


def grid_totals_state(decoded_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregation state of the grid-event panel (works on a stream or a batch)."""
    has_id = F.col("evento_id").isNotNull()
    latest = F.when(has_id, F.struct("tipo_evento", "alimentador_id", "municipio", "severidade"))
    order = F.when(has_id, F.struct("_kafka_timestamp", "_kafka_partition", "_kafka_offset"))
    return decoded_events.agg(
        count_true(has_id).alias("events"),
        count_true(has_id & F.col("severidade").isin(*rules.alarm_severities)).alias("alarms"),
        F.sum(F.col("clientes_afetados").cast("long")).alias("_customers"),
        F.max_by(latest, order).alias("_latest"),
        F.count(F.lit(1)).alias("_messages"),
        F.min("_kafka_timestamp").alias("_first"),
        F.max("_kafka_timestamp").alias("_last"))


def grid_totals(state: DataFrame) -> DataFrame:
    return state.select(
        "events", "alarms",
        F.coalesce(F.col("_customers"), F.lit(0)).cast("long").alias("clientes_afetados_total"),
        F.col("_latest.tipo_evento").alias("ultimo_tipo_evento"),
        F.col("_latest.alimentador_id").alias("ultimo_alimentador_id"),
        F.col("_latest.municipio").alias("ultimo_municipio"),
        F.col("_latest.severidade").alias("ultima_severidade"),
        _rate(F.col("_messages"), F.col("_first"), F.col("_last")).alias("messages_per_second"))


def reading_totals_state(decoded_readings: DataFrame) -> DataFrame:
    return decoded_readings.agg(
        count_true(F.col("leitura_id").isNotNull()).alias("readings"),
        count_true(F.col("is_anomalia_consumo")).alias("anomalias"),
        count_true(F.col("is_tensao_critica")).alias("tensao_critica"),
        count_true(F.col("is_possivel_fraude")).alias("possivel_fraude"),
        count_true(F.col("is_leitura_estimada")).alias("estimadas"),
        exact_sum(F.col("kwh_ativo")).alias("_kwh"),
        F.count(F.lit(1)).alias("_messages"),
        F.min("_kafka_timestamp").alias("_first"),
        F.max("_kafka_timestamp").alias("_last"))


def reading_totals(state: DataFrame) -> DataFrame:
    return state.select(
        "readings", "anomalias", "tensao_critica", "possivel_fraude", "estimadas",
        F.coalesce(F.col("_kwh").cast("double"), F.lit(0.0)).alias("kwh_total"),
        _rate(F.col("_messages"), F.col("_first"), F.col("_last")).alias("messages_per_second"))


def feeder_status_state(decoded_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Latest outage start, with its customers, and latest outage end of each feeder.

    Maxima don't depend on the order of deliveries, so late and repeated ones change nothing.
    """
    ts = parse_iso_utc(F.col("timestamp_evento"))
    starts = F.col("tipo_evento") == rules.outage_start
    known = decoded_events.where(F.col("alimentador_id").isNotNull() & ts.isNotNull()
                                 & F.col("tipo_evento").isin(rules.outage_start, rules.outage_end))
    return known.groupBy("alimentador_id").agg(
        F.max(F.when(starts, F.struct(ts.alias("ts"), "clientes_afetados"))).alias("_start"),
        F.max(F.when(~starts, ts)).alias("ultimo_fim"))


def feeder_status(state: DataFrame) -> DataFrame:
    began, ended = F.col("_start.ts"), F.col("ultimo_fim")
    out = began.isNotNull() & (ended.isNull() | (ended < began))
    return state.select("alimentador_id", out.alias("sem_energia"), began.alias("ultimo_inicio"), "ultimo_fim",
                        F.when(out, F.col("_start.clientes_afetados")).alias("clientes_afetados"))


#: Versions of a panel kept, so that a reader finishes with the one that it began with.
KEPT_VERSIONS = 3


def run_live_totals(stream_decoded: DataFrame, state_fn, finish_fn, store: TableStore, name: str,
                    timeout_s: Optional[float] = None) -> DataFrame:
    """Drain the stream, replacing the panel table ``name`` after each batch, and return the panel.

    A panel is replaced as a whole: readers see the old or the new one, never a part.
    """
    written = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(finish_fn(batch), "gold", name)
        written.append(store.version("gold", name))
        if len(written) > KEPT_VERSIONS:
            store.drop_version("gold", name, written.pop(0))

    with quick_checkpoints(store.spark, store.checkpoint(name)), session_settings(store.spark, state_per_core(store.spark)):
        query = (state_fn(stream_decoded).writeStream.outputMode("complete")
                 .foreachBatch(publish).option("checkpointLocation", store.checkpoint(name))
                 .trigger(availableNow=True).start())
        wait_until_drained(query, "live totals stream", timeout_s)
    return store.read("gold", name)
