"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

The source folder holds the two feed snapshots (``grid_event_feed``,
``meter_reading_feed``) and the network tables (``substations``, ``feeders``,
``equipment``), each as ``<name>.parquet``.  Table builders and stream jobs
write to the session's lake (see ``GridLake``).  Reports read the lake's curated
and gold tables, which are rebuilt only when messages have landed that they
lack or the substations changed.  Profiles of the feeds as they were sent, and jobs over
deduplicated messages, are lazy plans over the decoded feeds, so Spark prunes every
column they do not use down to the JSON parse.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import os
import uuid
from functools import cached_property
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.plans import continuity, customers, events, forecast, health, losses, metering, network, quality, readings, reports, restatement, storms, survival
from gridlens.plans.lake import EVENT_FEED, READING_FEED, GridLake
from gridlens.sources.feeds import (GRID_EVENT_FEED, METER_READING_FEED, decode_events,
                                    decode_readings, feed_snapshot, read_table)
from gridlens.streaming import alarms as alarm_stream
from gridlens.streaming import bursts, live, outages

log = logging.getLogger("gridlens")


class Inputs:
    """Lazy views of one source folder, from decoded feeds up to the curated tables."""

    def __init__(self, spark: SparkSession, source_dir: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.source_dir = source_dir
        self.rules = rules

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def event_feed(self) -> DataFrame:
        return feed_snapshot(self.spark, self.source_dir, GRID_EVENT_FEED)

    @cached_property
    def reading_feed(self) -> DataFrame:
        return feed_snapshot(self.spark, self.source_dir, METER_READING_FEED)

    @cached_property
    def decoded_events(self) -> DataFrame:
        return decode_events(self.event_feed)

    @cached_property
    def decoded_readings(self) -> DataFrame:
        return decode_readings(self.reading_feed)

    @cached_property
    def latest_events(self) -> DataFrame:
        return events.keep_latest_events(self.decoded_events)

    @cached_property
    def latest_readings(self) -> DataFrame:
        return readings.keep_latest_readings(self.decoded_readings)

    @cached_property
    def curated_events(self) -> DataFrame:
        """The lake's curated events, brought up to date first."""
        return GridLake(self.spark, self.source_dir, rules=self.rules).up_to_date_curated(EVENT_FEED)

    @cached_property
    def curated_readings(self) -> DataFrame:
        return GridLake(self.spark, self.source_dir, rules=self.rules).up_to_date_curated(READING_FEED)

    @cached_property
    def mtbf(self) -> DataFrame:
        return health.feeder_mtbf(self.curated_events, self.rules)


# ------------------------------------------------------------------ decode


def decode_grid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every grid-event delivery decoded into typed fields plus lineage."""
    return Inputs(spark, source_dir).decoded_events


def decode_meter_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every meter-reading delivery decoded into typed fields plus lineage."""
    return Inputs(spark, source_dir).decoded_readings


def keep_latest_grid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event id (undecodable messages form one group): the latest delivery by broker time, partition, offset."""
    return Inputs(spark, source_dir).latest_events


def keep_latest_meter_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per reading id (undecodable messages form one group): the latest delivery."""
    return Inputs(spark, source_dir).latest_readings


def duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after deduplication of both feeds, rows removed and the share removed."""
    i = Inputs(spark, source_dir)
    return quality.duplicate_audit(i.decoded_events, i.decoded_readings)


def undecodable_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows that yield no message id, with the reason; written to a quarantine table."""
    i = Inputs(spark, source_dir)
    df = quality.undecodable_messages(i.event_feed, i.reading_feed)
    lake = GridLake(spark, source_dir)
    return lake.store.replace(df, "raw", "quarantine", partition_by=["topic"])


def topic_backlog_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offset ranges, counts and envelope gaps per topic partition; logs a 3-message preview."""
    i = Inputs(spark, source_dir)
    for feed in (i.event_feed, i.reading_feed):
        for row in quality.backlog_preview(feed).collect():
            log.info("preview %s", row.asDict())
    return quality.topic_backlog(i.event_feed, i.reading_feed)


# ------------------------------------------------------------------ events


def substation_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The substation table with each substation's age in years as of the configured year."""
    return events.substation_dimension(read_table(spark, source_dir, "substations"))


def score_grid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed times, weather flag, regulatory class, criticality score and band, and calendar of each event."""
    i = Inputs(spark, source_dir)
    return events.score_events(i.latest_events, i.table("substations"))


def pair_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each outage start with the earliest outage end on its feeder within six hours, and the measured minutes."""
    i = Inputs(spark, source_dir)
    latest = i.latest_events.withColumn("ts_evento", events.parse_iso_utc(F.col("timestamp_evento")))
    return events.pair_outages(latest)


def derive_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alarm message per deduplicated event of CRITICO or ALTO severity."""
    return events.derive_alarms(Inputs(spark, source_dir).latest_events)


def feeder_label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feeders whose rows carry more than one (substation, region, town) label set, with the set gold tables keep."""
    i = Inputs(spark, source_dir)
    return quality.feeder_label_conflicts(i.latest_events, i.latest_readings)


# ---------------------------------------------------------------- readings


def meter_consumption_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per meter in time order: the interval since the previous reading and the energy delta, negatives zeroed."""
    d = readings.consumption_deltas(Inputs(spark, source_dir).latest_readings)
    return d.select("leitura_id", "medidor_id", "ts_leitura", "kwh_ativo", "kwh_ativo_anterior",
                    "ts_leitura_anterior", "intervalo_real_min", "delta_kwh", "is_delta_negativo",
                    "delta_kwh_ajustado")


def classify_reading_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nominal voltage, regulatory voltage class, deviation, power-factor class and calendar of each reading."""
    q = readings.classify_quality(Inputs(spark, source_dir).latest_readings)
    return q.select("leitura_id", "tensao_nominal_v", "classe_tensao_aneel", "desvio_tensao_pct",
                    "classe_fp", "ts_leitura", "hora_leitura", "dia_semana", "mes_leitura",
                    "periodo_dia")


def consumption_peer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reading's adjusted delta against its (feeder, meter type) peers: z-score, anomaly score and band."""
    d = readings.consumption_deltas(Inputs(spark, source_dir).latest_readings)
    return readings.peer_scores(d).select(
        "leitura_id", "alimentador_id", "tipo_medidor", "delta_kwh_ajustado", "media_kwh_alim",
        "stddev_kwh_alim", "z_score_consumo", "score_anomalia", "faixa_anomalia")


def fraud_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer fraud score, suspect flag and suspicion level of each reading."""
    d = readings.consumption_deltas(Inputs(spark, source_dir).latest_readings)
    return readings.score_fraud(readings.peer_scores(d)).select(
        "leitura_id", "score_fraude", "is_suspeita_fraude", "nivel_suspeita")


def voltage_flag_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The head-end's critical-voltage flag against the voltage and nominal it reports, per meter type."""
    return quality.voltage_flag_check(Inputs(spark, source_dir).latest_readings)


def voltage_conformity_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings per feeder and month in each regulatory voltage class, with poor and critical shares."""
    return quality.voltage_conformity_monthly(Inputs(spark, source_dir).curated_readings)


def flag_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of curated readings with a negative delta and share flagged as fraud suspects."""
    return quality.flag_rates(Inputs(spark, source_dir).curated_readings)


def reading_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every reading delivery: row count, head-end flag counts and rates, mean energy and voltage."""
    return quality.reading_profile(Inputs(spark, source_dir).decoded_readings)


def approx_customers_per_feeder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct metered customers per feeder and UTC day, from mergeable sketches, exact for small groups."""
    return quality.approx_customers_per_feeder(Inputs(spark, source_dir).curated_readings)


# -------------------------------------------------------------------- gold


def customers_per_feeder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct metered customers of each feeder over all history, the DEC and FEC denominator."""
    return continuity.customers_per_feeder(Inputs(spark, source_dir).curated_readings)


def monthly_outage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regulated outages per feeder and month: customer-hours, customers, counts, durations, weather outages."""
    return continuity.monthly_outage_totals(Inputs(spark, source_dir).curated_events)


def failure_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure-type events per feeder: counts by type, weather and severity, customers affected, repair times."""
    return health.failure_metrics(Inputs(spark, source_dir).curated_events)


def feeder_mtbf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean time between equipment failures per feeder, in hours."""
    return Inputs(spark, source_dir).mtbf


def fraud_losses_by_feeder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy diverted and revenue lost to suspect readings per feeder, priced by meter-type tariff."""
    return losses.fraud_losses(Inputs(spark, source_dir).curated_readings)


def energy_not_supplied(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy not supplied by regulated outages per feeder, and the revenue it cost."""
    return losses.energy_not_supplied(Inputs(spark, source_dir).curated_events)


# ----------------------------------------------------------- table builders


def ingest_grid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the grid-event feed stream into the raw table and return the table."""
    lake = GridLake(spark, source_dir)
    run = lake.ingest(EVENT_FEED)
    raw = lake.raw(EVENT_FEED)
    log.info("raw grid events: %d rows written in %d batches", run.rows_written, len(run.batches))
    for row in quality.event_null_profile(raw).collect():
        log.info("null profile %s", row.asDict())
    return raw


def ingest_meter_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the meter-reading feed stream into the raw table and return the table."""
    lake = GridLake(spark, source_dir)
    run = lake.ingest(READING_FEED)
    raw = lake.raw(READING_FEED)
    log.info("raw meter readings: %d rows written in %d batches", run.rows_written, len(run.batches))
    for row in quality.reading_profile(raw).collect():
        log.info("reading profile %s", row.asDict())
    return raw


def curate_grid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the event feed, then replace the curated event table from the raw table."""
    lake = GridLake(spark, source_dir)
    lake.ingest(EVENT_FEED)
    for row in quality.dedup_audit(lake.raw(EVENT_FEED), "evento_id", "grid_events").collect():
        log.info("duplicate audit %s", row.asDict())
    return lake.build_curated_events()


def curate_meter_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the reading feed, then replace the curated reading table from the raw table."""
    lake = GridLake(spark, source_dir)
    lake.ingest(READING_FEED)
    table = lake.build_curated_readings()
    for row in quality.dedup_audit(lake.raw(READING_FEED), "leitura_id", "meter_readings").collect():
        log.info("duplicate audit %s", row.asDict())
    for row in quality.flag_rates(table).collect():
        log.info("flag rates %s", row.asDict())
    return table


def merge_new_events_into_curated(spark: SparkSession, source_dir: str, lake: Optional[GridLake] = None) -> DataFrame:
    """Land new events and upsert them into the curated event table, which is built where it is missing."""
    lake = lake or GridLake(spark, source_dir)
    lake.ingest(EVENT_FEED)
    return lake.merge_curated_events() if lake.store.exists("curated", "grid_events") else lake.build_curated_events()


def merge_new_readings_into_curated(spark: SparkSession, source_dir: str, lake: Optional[GridLake] = None) -> DataFrame:
    """Land new readings and upsert them into the curated reading table, which is built where it is missing."""
    lake = lake or GridLake(spark, source_dir)
    lake.ingest(READING_FEED)
    return lake.merge_curated_readings() if lake.store.exists("curated", "meter_readings") else lake.build_curated_readings()


def continuity_kpis_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the curated tables, then replace the monthly continuity gold table."""
    lake = GridLake(spark, source_dir)
    lake.together(lake.build_curated)
    return lake.build_continuity()


def feeder_asset_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the curated event table, then replace the asset health gold table."""
    lake = GridLake(spark, source_dir)
    lake.ingest(EVENT_FEED)
    lake.build_curated_events()
    return lake.build_health()


def feeder_commercial_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the curated tables, then replace the commercial loss gold table."""
    lake = GridLake(spark, source_dir)
    lake.together(lake.build_curated)
    return lake.build_losses()


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole flow in dependency order, with each written table's row count."""
    return GridLake(spark, source_dir).refresh_all()


def several_batches(feed: DataFrame) -> Rules:
    """The usual rules, with batch limits low enough that even a small feed takes four batches."""
    share = max(1, -(-feed.count() // 4))
    return dataclasses.replace(DEFAULT_RULES, max_events_per_batch=min(DEFAULT_RULES.max_events_per_batch, share),
                               max_readings_per_batch=min(DEFAULT_RULES.max_readings_per_batch, share))


def resume_ingest_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop both ingests after their first committed batch, resume them from their
    checkpoints, and compare every offset's count in feed and raw table."""
    base = GridLake(spark, source_dir)
    root = os.path.join(base.store.root, f"resume-{uuid.uuid4().hex[:8]}")
    out = None
    for spec in (EVENT_FEED, READING_FEED):
        lake = GridLake(spark, source_dir, root=root, rules=several_batches(base.feed_snapshot(spec)))
        lake.ingest(spec, stop_after_batches=1)
        lake.ingest(spec)
        feed = lake.feed_snapshot(spec).groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_f"))
        raw = (lake.raw(spec).groupBy(F.col("_kafka_partition").alias("partition"),
                                      F.col("_kafka_offset").alias("offset"))
               .agg(F.count(F.lit(1)).alias("_r")))
        j = feed.join(raw, ["partition", "offset"], "full")
        f = F.coalesce(F.col("_f"), F.lit(0))
        r = F.coalesce(F.col("_r"), F.lit(0))
        g = j.groupBy("partition").agg(
            F.sum(f).alias("feed_rows"), F.sum(r).alias("rows"),
            F.sum(F.greatest(f - r, F.lit(0))).alias("missing"),
            F.sum(F.greatest(r - f, F.lit(0))).alias("doubled"))
        g = g.filter(F.col("feed_rows") > 0).select(
            F.lit(spec.raw_table).alias("table_name"), F.col("partition").alias("broker_partition"),
            F.col("feed_rows").cast("long"), F.col("rows").cast("long"),
            F.col("missing").cast("long"), F.col("doubled").cast("long"))
        out = g if out is None else out.unionByName(g)
    return out.orderBy("table_name", "broker_partition")


def live_grid_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running grid-event totals after draining the event stream into the panel table."""
    lake = GridLake(spark, source_dir)
    return live.run_live_totals(decode_events(lake.feed_stream(EVENT_FEED)), live.grid_totals_state, live.grid_totals, lake.store, "live_grid_totals")


def live_reading_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running meter-reading totals after draining the reading stream into the panel table."""
    lake = GridLake(spark, source_dir)
    return live.run_live_totals(decode_readings(lake.feed_stream(READING_FEED)), live.reading_totals_state, live.reading_totals, lake.store, "live_reading_totals")


def stream_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish alarms for severe events of the event stream; returns the published messages."""
    lake = GridLake(spark, source_dir)
    sink = lake.store.path("raw", "alarm_messages")
    alarm_stream.publish_alarm_stream(decode_events(lake.feed_stream(EVENT_FEED)), sink,
                                      lake.store.checkpoint("stream_alarms"))
    return alarm_stream.decode_alarms(spark.read.parquet(sink))


def publish_alarms_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one alarm for each severe event of the stream, however often it is delivered; returns the published messages."""
    lake = GridLake(spark, source_dir)
    sink = lake.store.path("raw", "alarm_messages_once")
    alarm_stream.publish_alarms_once(lake.feed_stream(EVENT_FEED), sink, lake.store.checkpoint("publish_alarms_once"))
    return alarm_stream.decode_alarms(spark.read.parquet(sink), alarm_stream.DELIVERY)


def escalate_open_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair outage starts and ends as they stream in, and escalate outages still open after six hours; each outage's state."""
    lake = GridLake(spark, source_dir)
    path = lake.store.path("gold", "outage_changes")
    outages.follow_outages(decode_events(lake.feed_stream(EVENT_FEED)), path, lake.store.checkpoint("escalate_open_outages"))
    now = lake.feed_snapshot(EVENT_FEED).agg(F.max("timestamp")).first()[0]
    return outages.outages_as_of(spark.read.schema(outages.CHANGES).parquet(path), now)


def alarm_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alarms that follow each other closely at a substation as bursts, after draining the event stream."""
    lake = GridLake(spark, source_dir)
    path = lake.store.path("gold", "alarm_burst_changes")
    bursts.follow_bursts(decode_events(lake.feed_stream(EVENT_FEED)), path, lake.store.checkpoint("alarm_bursts"))
    return bursts.current_bursts(spark.read.schema(bursts.CHANGES).parquet(path))


# ------------------------------------------------------------------- gold views


def _kpi(spark, source_dir):
    return GridLake(spark, source_dir).up_to_date("continuity_kpis_monthly")


def _health(spark, source_dir):
    return GridLake(spark, source_dir).up_to_date("feeder_asset_health")


def _losses(spark, source_dir):
    return GridLake(spark, source_dir).up_to_date("feeder_commercial_losses")


def continuity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Network-wide means of DEC and FEC and the number of limit violations."""
    return reports.continuity_summary(_kpi(spark, source_dir))


def violations_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuity violations and mean indices by area type."""
    return reports.violations_by_area(_kpi(spark, source_dir))


def continuity_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean continuity indices, limit use and violations per region, worst mean DEC first."""
    return reports.continuity_by_region(_kpi(spark, source_dir))


def compliance_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compliance by region, area type and DEC light: mean indices, limit use, violations, outage totals."""
    return reports.compliance_matrix(_kpi(spark, source_dir))


def dec_by_substation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of monthly DEC per substation and region, largest first."""
    return reports.dec_by_substation(_kpi(spark, source_dir))


def worst_dec_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten feeder-months with the highest DEC, with limits, use and light."""
    return reports.worst_dec_months(_kpi(spark, source_dir))


def dec_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which feeders broke their monthly DEC limit, most over the limit first."""
    return reports.dec_violations(_kpi(spark, source_dir))


def dec_light_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feeder-months per region and DEC traffic light."""
    return reports.dec_light_by_region(_kpi(spark, source_dir))


def health_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asset health per region: mean index, feeders per class, mean repair time and MTBF, worst first."""
    return reports.health_by_region(_health(spark, source_dir))


def health_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean health index and failures by substation age band."""
    return reports.health_by_age(_health(spark, source_dir))


def health_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asset health by region and class: feeders, mean index, failures, repair time, customers affected."""
    return reports.health_matrix(_health(spark, source_dir))


def critical_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten feeders in critical health, lowest index first, with action and deadline."""
    return reports.critical_assets(_health(spark, source_dir))


def lowest_mtbf_feeders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five feeders with the shortest mean time between equipment failures."""
    return reports.lowest_mtbf_feeders(Inputs(spark, source_dir).mtbf)


def losses_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud, energy-not-supplied and total revenue lost per region, largest total first."""
    return reports.losses_by_region(_losses(spark, source_dir))


def loss_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Network-wide loss totals and the number of feeders at critical and high loss risk."""
    return reports.loss_summary(_losses(spark, source_dir))


def largest_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten feeders with the largest estimated commercial loss."""
    return reports.largest_losses(_losses(spark, source_dir))


def loss_risk_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feeders per region and loss-risk level."""
    return reports.loss_risk_by_region(_losses(spark, source_dir))


def losses_with_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 feeders at critical or high loss risk with the largest loss, beside their asset health."""
    return reports.losses_with_health(_losses(spark, source_dir), _health(spark, source_dir))


def feeder_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per network feeder: latest monthly DEC and FEC, months in violation, health and loss."""
    return reports.feeder_scorecard(read_table(spark, source_dir, "feeders"), _kpi(spark, source_dir),
                                    _health(spark, source_dir), _losses(spark, source_dir))


# ------------------------------------------------------------ curated views


def event_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count, share and ok/warn status of the critical event fields, every delivery counted."""
    return quality.event_null_profile(Inputs(spark, source_dir).decoded_events)


def event_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers affected in total and the distinct substations and feeders seen in the event feed."""
    return quality.event_coverage(Inputs(spark, source_dir).decoded_events)


def raw_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each main label value in both feeds, every delivery counted."""
    i = Inputs(spark, source_dir)
    return reports.raw_value_counts(i.decoded_events, i.decoded_readings)


def event_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each value of the curated events' derived labels."""
    return reports.event_value_counts(Inputs(spark, source_dir).curated_events)


def reading_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each value of the curated readings' derived labels."""
    return reports.reading_value_counts(Inputs(spark, source_dir).curated_readings)


def voltage_class_by_meter_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated readings by meter type and regulatory voltage class."""
    return reports.pair_counts(Inputs(spark, source_dir).curated_readings, "tipo_medidor",
                               "classe_tensao_aneel", "leituras")


def power_factor_class_by_meter_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated readings by meter type and power-factor class."""
    return reports.pair_counts(Inputs(spark, source_dir).curated_readings, "tipo_medidor",
                               "classe_fp", "leituras")


def flagged_voltage_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading deliveries per region and how many the head-end flagged as critical voltage."""
    return reports.flagged_voltage_by_region(Inputs(spark, source_dir).decoded_readings)


def latest_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most recently delivered readings."""
    return reports.latest_readings(Inputs(spark, source_dir).decoded_readings)


def flagged_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reading delivery flagged as possible fraud, newest first."""
    return reports.flagged_readings(Inputs(spark, source_dir).decoded_readings)


def criticality_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean criticality, events and customers affected per region, highest mean first."""
    return reports.criticality_by_region(Inputs(spark, source_dir).curated_events)


def event_class_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 (region, class, band) groups with the most customers affected."""
    return reports.event_class_matrix(Inputs(spark, source_dir).curated_events)


def most_affected_feeders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five feeders whose failures and outage starts affected the most customers."""
    return reports.most_affected_feeders(Inputs(spark, source_dir).curated_events)


def consumption_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean adjusted consumption, mean demand and readings by meter type and period of day."""
    return reports.consumption_profile(Inputs(spark, source_dir).curated_readings)


def voltage_quality_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings, critical and poor voltage counts and mean deviation per region."""
    return reports.voltage_quality_by_region(Inputs(spark, source_dir).curated_readings)


def most_suspect_feeders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five feeders with the most fraud-suspect readings."""
    return reports.most_suspect_feeders(Inputs(spark, source_dir).curated_readings)


def network_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Substations, feeders, equipment, customers served and the regions covered."""
    i = Inputs(spark, source_dir)
    return network.network_summary(i.table("substations"), i.table("feeders"), i.table("equipment"))


def feeder_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feeders of the chosen substations (all by default) with their equipment."""
    i = Inputs(spark, source_dir)
    return network.feeder_equipment(i.table("substations"), i.table("feeders"), i.table("equipment"))


def fraud_flag_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per meter: whether the head-end flags it as possible fraud, and a learned probability.

    The held-out area under the ROC curve is logged."""
    from gridlens.plans.fraud_model import fit_fraud_flag_model
    return fit_fraud_flag_model(Inputs(spark, source_dir).curated_readings).scores


def outage_pairing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feeder: outage starts paired with an end or left on their estimate, ends unused or shared."""
    return quality.outage_pairing_audit(Inputs(spark, source_dir).latest_events)


def continuity_kpis_served_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly DEC and FEC per feeder over the customers it serves, beside the metered-base indices."""
    i = Inputs(spark, source_dir)
    return continuity.continuity_kpis_served_base(i.curated_events, i.table("feeders"), i.rules)


def enf_from_measured_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy not supplied per feeder priced from its mean measured demand, beside the fixed-demand figure."""
    i = Inputs(spark, source_dir)
    return losses.energy_not_supplied_measured(i.curated_events, i.curated_readings, i.rules)


def health_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The asset health index per feeder and month, with its change from the previous month."""
    i = Inputs(spark, source_dir)
    return health.health_trend_monthly(i.curated_events, i.rules)


def loss_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud and energy-not-supplied losses per feeder and month, their total and risk level."""
    i = Inputs(spark, source_dir)
    return losses.loss_trend_monthly(i.curated_readings, i.curated_events, i.rules)


# ------------------------------------------------- customers, episodes, forecast


def monthly_meter_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy and its price per meter and local month, at the tariff in force on the day of use."""
    i = Inputs(spark, source_dir)
    return customers.monthly_meter_bills(i.latest_readings, i.table("tariffs"), i.rules)


def customer_interruptions_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours without supply and interruptions per customer and local month, as their meters recorded them."""
    return customers.customer_interruptions_monthly(Inputs(spark, source_dir).latest_readings)


def meters_to_inspect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meters whose interval energy looks like fraud, by the revenue at stake, largest first."""
    return customers.meters_to_inspect(Inputs(spark, source_dir).latest_readings)


def complete_meter_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each meter's daily energy with missing intervals estimated.  All gaps are stored as ``missing_intervals``."""
    lake, latest = GridLake(spark, source_dir), Inputs(spark, source_dir).latest_readings
    gaps = metering.missing_intervals(metering.known_intervals(latest), DEFAULT_RULES.most_estimated_intervals)
    lake.store.replace(gaps.select("medidor_id", "inicio", "faltantes", "kwh_estimado"), "gold", "missing_intervals")
    return metering.complete_energy(latest)


def lasting_consumption_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meters whose consumption fell to a lasting lower level, and since when."""
    return metering.lasting_drops(Inputs(spark, source_dir).latest_readings)


def feeder_load_percentiles(spark: SparkSession, source_dir: str, since: Optional[dt.date] = None, until: Optional[dt.date] = None) -> DataFrame:
    """Typical and peak demand and the voltage spread per feeder and hour, for any range of days, from stored daily summaries."""
    store = GridLake(spark, source_dir).store
    return metering.load_percentiles(store.replace(metering.load_summaries(Inputs(spark, source_dir).latest_readings), "gold", "feeder_load"), since, until)


def equipment_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long equipment of each type and age runs without failing, units that haven't failed included."""
    i = Inputs(spark, source_dir)
    timed = i.latest_events.withColumn("ts_evento", events.parse_iso_utc(F.col("timestamp_evento")))
    return survival.survival_curves(survival.equipment_spells(timed, i.table("equipment")))


def nearest_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The equipment nearest to each meter, and whether both are on the same feeder."""
    i = Inputs(spark, source_dir)
    return network.nearest_equipment(i.latest_readings, i.table("equipment"))


def weather_storms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather outages near in time and place as storms, with the feeders and customers each one hit."""
    i = Inputs(spark, source_dir)
    return storms.weather_storms(storms.placed_outages(i.curated_events, i.table("equipment")))


def outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping outages of a feeder merged into episodes, so that one outage counts once."""
    return continuity.outage_episodes(Inputs(spark, source_dir).curated_events)


def tariff_and_limit_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly continuity and revenue losses per feeder, by the tariffs and limits in force at the time."""
    i = Inputs(spark, source_dir)
    return losses.monthly_results_in_force(i.curated_events, i.curated_readings, i.table("tariffs"),
                                           i.table("continuity_limits"), i.rules)


def forecast_feeder_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures expected per feeder in the next 28 days, with a check on the last 28.

    The forecast is stored, and its error is logged beside that of one figure for all feeders."""
    i = Inputs(spark, source_dir)
    expected = GridLake(spark, source_dir).store.replace(
        forecast.forecast_failures(i.curated_events, i.table("feeders"), i.rules), "gold", "failure_forecast")
    for row in forecast.forecast_error(expected).collect():
        log.info("failure forecast, mean squared error %s", row.asDict())
    return expected


def forecast_class_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly energy of a typical customer of each class for the next seven days, with a check on the last seven.

    The forecast is stored, and its error is logged beside that of each class's mean."""
    measured = Inputs(spark, source_dir).curated_readings
    expected = GridLake(spark, source_dir).store.replace(forecast.forecast_class_energy(measured), "gold", "class_energy_forecast")
    for row in forecast.energy_forecast_error(expected, measured).collect():
        log.info("energy forecast, relative squared error %s", row.asDict())
    return expected


def restated_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feeder-month's continuity indices as published at the month's close and as known now, and which need correcting."""
    lake = GridLake(spark, source_dir)
    current = lake.up_to_date("continuity_kpis_monthly")
    published = restatement.published_continuity(lake.raw(EVENT_FEED), lake.table("substations"),
                                                 continuity.customers_per_feeder(lake.curated_readings()), lake.rules)
    return restatement.restated_continuity(published, current)


def unreported_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interruptions that customers' meters recorded but no grid event explains, per feeder and month."""
    i = Inputs(spark, source_dir)
    return restatement.unreported_outages(i.curated_readings, continuity.outage_episodes(i.curated_events), i.rules)


def live_feeder_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which feeders are without power, since when and for how many customers, after draining the event stream."""
    lake = GridLake(spark, source_dir)
    return live.run_live_totals(decode_events(lake.feed_stream(EVENT_FEED)), live.feeder_status_state, live.feeder_status, lake.store, "live_feeder_status")


def lake_tables_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make the lake's tables readable by name in SQL, and describe their columns, types and nulls."""
    return quality.describe_tables(spark, GridLake(spark, source_dir).name_tables())
