"""Continuity of supply: monthly DEC (outage hours per customer) and FEC (outages
per customer) per feeder, against the regulator's limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import count_true, exact_mean, exact_sum, rnd
from gridlens.functions.timeparts import utc_month, utc_year
from gridlens.operators.intervals import merge_intervals
from gridlens.operators.profiles import smallest

FEEDER_LABELS = ("subestacao_id", "regional", "municipio")


def customers_per_feeder(readings: DataFrame) -> DataFrame:
    """Distinct metered customers of each feeder over all history, exact.

    Labels are the smallest (substation, region, town) among the feeder's rows.
    The distinct count runs as two aggregations, first per (feeder, customer),
    so a feeder with many customers is spread over tasks.
    """
    return readings.groupBy("alimentador_id").agg(
        smallest(*FEEDER_LABELS).alias("_l"),
        F.count_distinct("cliente_id").alias("total_clientes_conjunto"),
    ).select("alimentador_id", "_l.*", "total_clientes_conjunto")


def regulated_outages(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outage starts and equipment failures of a regulated class."""
    return events.filter(F.col("tipo_evento").isin(*rules.regulated_types)
                         & F.col("classe_aneel").isin(*rules.regulated_classes))


def monthly_outage_totals(curated_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Regulated outages per feeder and UTC month of their start."""
    out = regulated_outages(curated_events, rules).withColumns({
        "duracao_horas": rnd(F.col("duracao_interrupcao_min") / 60.0, 4),
        "ano": utc_year(F.col("ts_evento")),
        "mes": utc_month(F.col("ts_evento")),
    })
    hours = F.col("duracao_horas")
    return out.groupBy("alimentador_id", "ano", "mes").agg(
        smallest(*FEEDER_LABELS).alias("_l"),
        exact_sum(F.col("clientes_afetados") * hours).alias("soma_client_horas"),
        F.sum(F.col("clientes_afetados").cast("long")).alias("soma_clientes"),
        F.count(F.lit(1)).alias("num_interrupcoes"),
        exact_mean(hours).alias("duracao_media_horas"),
        F.max(hours).alias("duracao_max_horas"),
        count_true(F.col("is_evento_climatico")).alias("interrupcoes_climaticas"),
        exact_mean(F.col("score_criticidade")).alias("score_criticidade_medio"),
    ).select("alimentador_id", "_l.*", "ano", "mes", "soma_client_horas", "soma_clientes",
             "num_interrupcoes", "duracao_media_horas", "duracao_max_horas",
             "interrupcoes_climaticas", "score_criticidade_medio")


CONTINUITY_COLUMNS = [
    "alimentador_id", "subestacao_id", "regional", "municipio", "ano", "mes", "tipo_area",
    "num_interrupcoes", "duracao_media_horas", "duracao_max_horas", "interrupcoes_climaticas",
    "score_criticidade_medio", "total_clientes_conjunto", "dec_horas", "dec_minutos", "fec_vezes",
    "limite_dec_horas", "limite_fec_vezes", "pct_limite_dec", "pct_limite_fec", "violacao_dec",
    "violacao_fec", "violacao_alguma", "semaforo_dec", "semaforo_fec", "versao_gold",
]


def continuity_kpis(totals: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES,
                    use_default_base: bool = True) -> DataFrame:
    """DEC and FEC per feeder-month with limits, violations and traffic lights.

    The customer base comes from ``customers`` on the feeder id; a feeder with
    no customers on record uses the default base (or, without
    ``use_default_base``, gets null indices), and a base of 0 gives null indices.
    """
    base = customers.select(F.col("alimentador_id").alias("_fid"),
                            F.col("total_clientes_conjunto").alias("_cc"))
    j = totals.join(base, totals["alimentador_id"] == base["_fid"], "left")
    cc = (F.coalesce(F.col("_cc"), F.lit(rules.default_customer_base).cast("long")) if use_default_base
          else F.col("_cc").cast("long"))
    area = F.col("tipo_area")
    dec_limit = R.lookup(area, rules.dec_limits, rules.dec_limits["RURAL"]).cast("double")
    fec_limit = R.lookup(area, rules.fec_limits, rules.fec_limits["RURAL"]).cast("double")
    out = j.withColumns({
        "total_clientes_conjunto": cc,
        "tipo_area": R.area_type(F.col("alimentador_id"), rules),
    }).withColumns({
        "dec_horas": rnd(F.try_divide(F.col("soma_client_horas"), F.col("total_clientes_conjunto")), 4),
        "fec_vezes": rnd(F.try_divide(F.col("soma_clientes").cast("double"),
                                      F.col("total_clientes_conjunto")), 4),
        "limite_dec_horas": dec_limit,
        "limite_fec_vezes": fec_limit,
    }).withColumns({
        "dec_minutos": rnd(F.col("dec_horas") * 60, 2),
        "pct_limite_dec": rnd(F.col("dec_horas") / F.col("limite_dec_horas") * 100, 1),
        "pct_limite_fec": rnd(F.col("fec_vezes") / F.col("limite_fec_vezes") * 100, 1),
        "violacao_dec": F.col("dec_horas") > F.col("limite_dec_horas"),
        "violacao_fec": F.col("fec_vezes") > F.col("limite_fec_vezes"),
    }).withColumns({
        "violacao_alguma": F.col("violacao_dec") | F.col("violacao_fec"),
        "semaforo_dec": R.traffic_light(F.col("pct_limite_dec"), rules),
        "semaforo_fec": R.traffic_light(F.col("pct_limite_fec"), rules),
        "versao_gold": F.lit(rules.gold_version),
    })
    return out.select(*CONTINUITY_COLUMNS)


def build_continuity(curated_events: DataFrame, curated_readings: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    return continuity_kpis(monthly_outage_totals(curated_events, rules),
                           customers_per_feeder(curated_readings), rules)


def continuity_kpis_served_base(curated_events: DataFrame, feeders: DataFrame,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly DEC and FEC per feeder over the customers the feeder serves.

    The regular indices divide by metered customers, a small sample of the
    customers an outage affects, which inflates them; this variant divides by
    the feeder table's ``num_clientes`` and leaves feeders missing from it
    with null indices.  Limits, violations and lights follow the same rules.
    """
    served = feeders.select(F.col("id").alias("alimentador_id"),
                            F.col("num_clientes").cast("long").alias("total_clientes_conjunto"))
    return continuity_kpis(monthly_outage_totals(curated_events, rules), served, rules,
                           use_default_base=False)


def outage_episodes(curated_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Regulated outages of a feeder that overlap or touch, merged into episodes.

    An outage reported by several events thus counts once, with the most customers that any of them
    names.  Missing and negative durations count as 0.  A feeder's outages are merged by UTC day
    first, then across days.
    """
    micros = 1_000_000
    outages = regulated_outages(curated_events, rules).where(
        F.col("alimentador_id").isNotNull() & F.col("ts_evento").isNotNull())
    seconds = F.round(F.greatest(F.coalesce("duracao_interrupcao_min", F.lit(0.0)), F.lit(0.0)) * 60).cast("long")
    start = F.unix_micros("ts_evento")
    spans = outages.select("alimentador_id", start.alias("inicio"), (start + seconds * micros).alias("fim"),
                           F.lit(1).cast("long").alias("ocorrencias"), "clientes_afetados")
    merged = merge_intervals(spans, "alimentador_id", "inicio", "fim", F.floor(F.col("inicio") / (86400 * micros)),
                             {"ocorrencias": F.sum("ocorrencias"), "clientes_afetados": F.max("clientes_afetados")})
    minutes = (F.col("fim") - F.col("inicio")) / (60 * micros)
    return merged.select(
        "alimentador_id", F.timestamp_micros("inicio").alias("inicio"), F.timestamp_micros("fim").alias("fim"),
        minutes.alias("duracao_min"), "ocorrencias", "clientes_afetados",
        (F.col("clientes_afetados") * minutes / 60).alias("cliente_horas"))
