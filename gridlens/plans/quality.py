"""Data-quality profiles of the feeds and the curated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import rules as R
from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions.numeric import count_true, exact_mean, rnd, safe_pct
from gridlens.functions.timeparts import parse_iso_utc, utc_date, utc_month, utc_year
from gridlens.operators.profiles import null_counts, smallest
from gridlens.sources.feeds import STRICT_JSON, message_shape

EVENT_CRITICAL_FIELDS = ["evento_id", "tipo_evento", "severidade", "subestacao_id",
                         "alimentador_id", "timestamp_evento"]


def event_null_profile(decoded_events: DataFrame) -> DataFrame:
    """Null count, share and ok/warn status of each critical event field, in one scan."""
    n = null_counts(decoded_events, EVENT_CRITICAL_FIELDS)
    return n.select("campo", "nulos",
                    safe_pct(F.col("nulos"), F.col("rows")).alias("pct_nulos"),
                    F.when(F.col("nulos") == 0, "ok").otherwise("warn").alias("status"))


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the tables that SQL knows by ``names``: its type, the table's rows and the column's nulls."""
    described = []
    for name in names:
        table = spark.table(name)
        types = F.create_map(*[F.lit(part) for field in table.schema for part in (field.name, field.dataType.simpleString())])
        described.append(null_counts(table, table.columns).select(
            F.lit(name).alias("table_name"), F.col("campo").alias("column_name"),
            types[F.col("campo")].alias("column_type"), "rows", F.col("nulos").alias("nulls")))
    return reduce(DataFrame.unionByName, described)


def event_coverage(decoded_events: DataFrame) -> DataFrame:
    return decoded_events.agg(
        F.sum(F.col("clientes_afetados").cast("long")).alias("clientes_afetados_total"),
        F.count_distinct("subestacao_id").alias("subestacoes"),
        F.count_distinct("alimentador_id").alias("alimentadores"))


def reading_profile(decoded_readings: DataFrame) -> DataFrame:
    agg = decoded_readings.agg(
        F.count(F.lit(1)).alias("leituras"),
        count_true(F.col("is_anomalia_consumo")).alias("anomalias"),
        count_true(F.col("is_tensao_critica")).alias("tensao_critica"),
        count_true(F.col("is_possivel_fraude")).alias("fraude"),
        count_true(F.col("is_leitura_estimada")).alias("estimadas"),
        exact_mean(F.col("kwh_ativo")).alias("kwh_medio"),
        exact_mean(F.col("tensao_v")).alias("tensao_media"))
    return agg.select("leituras", "anomalias", "tensao_critica", "fraude", "estimadas",
                      safe_pct(F.col("anomalias"), F.col("leituras")).alias("pct_anomalias"),
                      safe_pct(F.col("tensao_critica"), F.col("leituras")).alias("pct_tensao_critica"),
                      "kwh_medio", "tensao_media")


def dedup_audit(decoded: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows before and after keeping the latest delivery per ``key`` for one feed.

    Rows after is the number of distinct ids with null counted as one id, which
    is exactly the row count of the deduplicated table.
    """
    a = decoded.agg(F.count(F.lit(1)).alias("rows_before"),
                    (F.count_distinct(key) + F.max(F.when(F.col(key).isNull(), 1).otherwise(0)))
                    .alias("rows_after"))
    a = a.select(F.lit(table_name).alias("table_name"), "rows_before",
                 F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"))
    return a.select("table_name", "rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                    safe_pct(F.col("rows_before") - F.col("rows_after"), F.col("rows_before"))
                    .alias("pct_removed"))


def duplicate_audit(decoded_events: DataFrame, decoded_readings: DataFrame) -> DataFrame:
    """Deduplication audit of both feeds."""
    return dedup_audit(decoded_events, "evento_id", "grid_events").unionByName(
        dedup_audit(decoded_readings, "leitura_id", "meter_readings"))


def flag_rates(curated_readings: DataFrame) -> DataFrame:
    a = curated_readings.agg(
        F.count(F.lit(1)).alias("leituras"),
        count_true(F.col("is_delta_negativo")).alias("deltas_negativos"),
        count_true(F.col("is_suspeita_fraude")).alias("suspeitas"))
    return a.select("leituras", "deltas_negativos", "suspeitas",
                    safe_pct(F.col("deltas_negativos"), F.col("leituras")).alias("pct_deltas_negativos"),
                    safe_pct(F.col("suspeitas"), F.col("leituras")).alias("pct_suspeitas"))


def undecodable_messages(event_feed: DataFrame, reading_feed: DataFrame) -> DataFrame:
    """Feed rows whose message yields no id, with the reason: null value, not a JSON
    object, or an object whose id is absent or null."""
    def quarantine(feed, id_field):
        shape = message_shape(F.col("value"))
        text = F.col("value").cast("string")
        typed_id = F.from_json(text, f"{id_field} string", STRICT_JSON)[id_field]
        reason = F.when(shape == "object", F.lit("missing_id")).otherwise(shape)
        return (feed.withColumn("_id", F.when(shape == "object", typed_id))
                .filter(F.col("_id").isNull())
                .select("topic", "partition", "offset", F.col("timestamp").alias("broker_time"),
                        reason.alias("reason"), text.alias("value_text")))
    return quarantine(event_feed, "evento_id").unionByName(quarantine(reading_feed, "leitura_id"))


def feeder_label_conflicts(latest_events: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Feeders whose rows carry more than one (substation, region, town) label set."""
    def conflicts(df, source):
        triple = F.struct("subestacao_id", "regional", "municipio")
        g = (df.filter(F.col("alimentador_id").isNotNull()).groupBy("alimentador_id").agg(
            F.count_distinct(triple).alias("label_sets"),
            F.count(F.lit(1)).alias("rows"),
            smallest("subestacao_id", "regional", "municipio").alias("_l")))
        return g.filter(F.col("label_sets") > 1).select(
            F.lit(source).alias("source"), "alimentador_id", "label_sets", "rows",
            F.col("_l.subestacao_id").alias("kept_subestacao_id"),
            F.col("_l.regional").alias("kept_regional"),
            F.col("_l.municipio").alias("kept_municipio"))
    return conflicts(latest_events, "events").unionByName(conflicts(latest_readings, "readings"))


def voltage_flag_check(latest_readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The head-end's critical-voltage flag against the voltage and nominal it reports."""
    v = F.col("tensao_v")
    n = R.nominal_voltage(F.col("tipo_medidor"), rules)
    out_of_range = ~R.voltage_in_range(v, n, rules)
    flag = F.col("is_tensao_critica")
    return (latest_readings.filter(v.isNotNull()).groupBy("tipo_medidor").agg(
        F.count(F.lit(1)).alias("leituras"),
        count_true(flag).alias("sinalizadas"),
        count_true(out_of_range).alias("fora_da_faixa"),
        count_true(flag.isNull() | (flag != out_of_range)).alias("divergentes"))
        .orderBy("tipo_medidor"))


def voltage_conformity_monthly(curated_readings: DataFrame) -> DataFrame:
    cls = F.col("classe_tensao_aneel")
    r = curated_readings.filter(F.col("ts_leitura").isNotNull()).withColumns({
        "ano": utc_year(F.col("ts_leitura")), "mes": utc_month(F.col("ts_leitura"))})
    g = r.groupBy("alimentador_id", "ano", "mes").agg(
        F.count(F.lit(1)).alias("leituras"),
        count_true(cls == "ADEQUADA").alias("adequadas"),
        count_true(cls == "PRECARIA").alias("precarias"),
        count_true(cls == "CRITICA").alias("criticas"))
    return g.select("alimentador_id", "ano", "mes", "leituras", "adequadas", "precarias", "criticas",
                    rnd(F.col("precarias") / F.col("leituras") * 100, 2).alias("pct_precaria"),
                    rnd(F.col("criticas") / F.col("leituras") * 100, 2).alias("pct_critica"))


def topic_backlog(*feeds: DataFrame) -> DataFrame:
    """Per topic and partition of bounded feed snapshots: offset range, message count,
    distinct offsets, null keys and values, and broker time range.  Nothing is decoded."""
    out = None
    for feed in feeds:
        g = feed.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("offset").alias("distinct_offsets"),
            count_true(F.col("key").isNull()).alias("null_keys"),
            count_true(F.col("value").isNull()).alias("null_values"),
            F.min("timestamp").alias("first_broker_time"),
            F.max("timestamp").alias("last_broker_time"))
        out = g if out is None else out.unionByName(g)
    return out.orderBy("topic", "partition")


def backlog_preview(feed: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` messages of a feed snapshot: key, value, partition, offset and time."""
    return (feed.select(F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"), "partition", "offset",
                        "timestamp")
            .orderBy("timestamp", "partition", "offset").limit(n))


def approx_customers_per_feeder(curated_readings: DataFrame, lg_k: int = 13) -> DataFrame:
    """Estimated distinct metered customers per feeder and UTC day, with exact reading counts.

    Each (feeder, day) gets a theta sketch of hashed customer ids.  Up to
    ``2 ** lg_k`` customers it keeps every hash and the count is exact; beyond,
    at ``lg_k = 13``, the relative standard error is about 1.1 %.  Sketches
    merge across days and feeders without rescanning.
    """
    r = curated_readings.filter(F.col("ts_leitura").isNotNull()).withColumn(
        "dia", utc_date(F.col("ts_leitura")))
    # A sketch of the texts themselves would pass over an empty id.
    customer = F.when(F.col("cliente_id").isNotNull(), F.xxhash64("cliente_id"))
    g = r.groupBy("alimentador_id", "dia").agg(
        F.theta_sketch_agg(customer, lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("leituras"))
    return g.select("alimentador_id", "dia",
                    F.theta_sketch_estimate(F.col("_sketch")).cast("long").alias("clientes_aprox"),
                    "leituras")


def outage_pairing_audit(latest_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per feeder (null a group): how outage starts and ends paired up.

    Starts that found an end within the tolerance, starts left on their
    estimated duration, ends never used, ends shared by several starts, and the
    mean measured duration.  It sizes how much of the continuity figures rests
    on estimates rather than measured outages.
    """
    from gridlens.plans.events import with_outage_match

    t = F.col("tipo_evento")
    ev = latest_events.filter(t.isin(rules.outage_start, rules.outage_end)).select(
        "evento_id", "tipo_evento", "alimentador_id",
        parse_iso_utc(F.col("timestamp_evento")).alias("ts_evento"))
    matched = with_outage_match(ev, rules)
    feeder = F.struct(F.col("alimentador_id").alias("f")).alias("_f")
    starts = matched.filter(t == rules.outage_start).groupBy(feeder).agg(
        F.count(F.lit(1)).alias("inicios"),
        F.count("evento_id_fim").alias("inicios_pareados"),
        exact_mean(F.col("duracao_real_min")).alias("duracao_real_media_min"))
    used = (matched.filter((t == rules.outage_start) & F.col("evento_id_fim").isNotNull())
            .groupBy(feeder, "evento_id_fim").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("_f").agg(F.count(F.lit(1)).alias("fins_usados"),
                               count_true(F.col("_n") > 1).alias("fins_compartilhados")))
    ends = ev.filter(t == rules.outage_end).groupBy(feeder).agg(F.count(F.lit(1)).alias("fins"))
    j = starts.join(ends, "_f", "full").join(used, "_f", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        F.col("_f.f").alias("alimentador_id"),
        F.coalesce("inicios", zero).alias("inicios"),
        F.coalesce("inicios_pareados", zero).alias("inicios_pareados"),
        (F.coalesce("inicios", zero) - F.coalesce("inicios_pareados", zero)).alias("inicios_sem_fim"),
        F.coalesce("fins", zero).alias("fins"),
        F.coalesce("fins_usados", zero).alias("fins_usados"),
        (F.coalesce("fins", zero) - F.coalesce("fins_usados", zero)).alias("fins_sem_inicio"),
        F.coalesce("fins_compartilhados", zero).alias("fins_compartilhados"),
        "duracao_real_media_min",
        rnd(F.try_divide(F.col("inicios_pareados").cast("double"), F.col("inicios")) * 100, 1)
        .alias("pct_pareados"))
