"""Commercial losses per feeder: revenue lost to suspected fraud and to energy not
supplied during outages, with a loss-risk level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import SUM_DECIMAL, count_true, exact_mean, exact_sum, rnd
from gridlens.operators.profiles import smallest
from gridlens.functions.timeparts import utc_date, utc_month, utc_year
from gridlens.operators.validity import in_force
from gridlens.plans.continuity import FEEDER_LABELS, build_continuity, regulated_outages
from gridlens.plans.customers import total, with_tariff

FRAUD_LOSS_COLUMNS = [
    "alimentador_id", "subestacao_id", "regional", "municipio", "total_leituras",
    "leituras_suspeitas", "pct_suspeitas", "kwh_total_reportado", "kwh_estimado_desviado",
    "receita_perdida_fraude_rs", "score_fraude_medio",
]


def fraud_losses(curated_readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Energy diverted and revenue lost to suspect readings per feeder, priced by tariff."""
    d = F.col("delta_kwh_ajustado")
    suspect = F.col("is_suspeita_fraude")
    price = R.tariff(F.col("tipo_medidor"), rules)
    agg = curated_readings.groupBy("alimentador_id").agg(
        smallest(*FEEDER_LABELS).alias("_l"),
        F.count(F.lit(1)).alias("total_leituras"),
        count_true(suspect & F.col("medidor_id").isNotNull()).alias("leituras_suspeitas"),
        exact_sum(d).alias("_kwh"),
        exact_sum(F.when(suspect, d * rules.diverted_energy_factor).otherwise(F.lit(0.0))).alias("_div"),
        exact_sum(F.when(suspect, d * rules.lost_revenue_factor * price)
                  .otherwise(F.lit(0.0))).alias("_rev"),
        exact_mean(F.col("score_fraude")).alias("score_fraude_medio"),
    )
    return agg.select(
        "alimentador_id", "_l.*", "total_leituras", "leituras_suspeitas",
        rnd(F.col("leituras_suspeitas") / F.col("total_leituras") * 100, 1).alias("pct_suspeitas"),
        rnd(F.col("_kwh"), 2).alias("kwh_total_reportado"),
        rnd(F.col("_div"), 2).alias("kwh_estimado_desviado"),
        rnd(F.col("_rev"), 2).alias("receita_perdida_fraude_rs"),
        "score_fraude_medio")


ENF_COLUMNS = ["alimentador_id", "subestacao_id", "regional", "municipio", "num_interrupcoes",
               "soma_clientes_afetados", "duracao_media_min", "enf_kwh", "enf_receita_perdida_rs"]


def energy_not_supplied(curated_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Energy not supplied by regulated outages per feeder, and the revenue it cost."""
    outages = regulated_outages(curated_events, rules)
    cust = F.col("clientes_afetados")
    dur = F.col("duracao_interrupcao_min")
    agg = outages.groupBy("alimentador_id").agg(
        smallest(*FEEDER_LABELS).alias("_l"),
        F.count(F.lit(1)).alias("num_interrupcoes"),
        F.sum(cust.cast("long")).alias("soma_clientes_afetados"),
        exact_mean(dur).alias("duracao_media_min"),
        F.sum((cust * (dur / 60.0) * rules.enf_kw_per_customer).cast(SUM_DECIMAL)).alias("_e"),
    )
    e = F.col("_e")
    return agg.select(
        "alimentador_id", "_l.*", "num_interrupcoes", "soma_clientes_afetados", "duracao_media_min",
        rnd(e.cast("double"), 2).alias("enf_kwh"),
        rnd((e * F.lit(rules.enf_tariff).cast("decimal(10,4)")).cast("double"), 2)
        .alias("enf_receita_perdida_rs"))


COMMERCIAL_LOSS_COLUMNS = FRAUD_LOSS_COLUMNS + [
    "num_interrupcoes", "soma_clientes_afetados", "duracao_media_min", "enf_kwh",
    "enf_receita_perdida_rs", "total_perda_estimada_rs", "nivel_risco_perda", "versao_gold",
]


def commercial_losses(fraud: DataFrame, enf: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fraud losses plus energy-not-supplied losses per feeder with readings.

    Feeders without outages get zero energy-not-supplied figures and a null
    mean duration; feeders with outages but no readings have no row.
    """
    e = enf.select(F.col("alimentador_id").alias("_fid"), F.lit(True).alias("_has_enf"),
                   "num_interrupcoes", "soma_clientes_afetados", "duracao_media_min", "enf_kwh",
                   "enf_receita_perdida_rs")
    j = fraud.join(e, fraud["alimentador_id"] == e["_fid"], "left")
    has = F.col("_has_enf").isNotNull()

    def zero_if_absent(c, zero):
        return F.when(has, F.col(c)).otherwise(F.lit(zero))

    out = j.withColumns({
        "num_interrupcoes": zero_if_absent("num_interrupcoes", 0).cast("long"),
        "soma_clientes_afetados": zero_if_absent("soma_clientes_afetados", 0).cast("long"),
        "enf_kwh": zero_if_absent("enf_kwh", 0.0).cast("double"),
        "enf_receita_perdida_rs": zero_if_absent("enf_receita_perdida_rs", 0.0).cast("double"),
    }).withColumn("total_perda_estimada_rs",
                  rnd(F.col("receita_perdida_fraude_rs") + F.col("enf_receita_perdida_rs"), 2))
    out = out.withColumns({
        "nivel_risco_perda": R.loss_risk(F.col("total_perda_estimada_rs"), rules),
        "versao_gold": F.lit(rules.gold_version),
    })
    return out.select(*COMMERCIAL_LOSS_COLUMNS)


def build_losses(curated_readings: DataFrame, curated_events: DataFrame,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    return commercial_losses(fraud_losses(curated_readings, rules),
                             energy_not_supplied(curated_events, rules), rules)


def energy_not_supplied_measured(curated_events: DataFrame, curated_readings: DataFrame,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Energy not supplied per feeder, priced from each feeder's measured demand.

    The regular figure assumes a fixed demand per affected customer; here it
    is the mean ``kw_demanda`` of the feeder's curated readings (one meter per
    customer), falling back to the fixed figure for feeders without demand
    readings.  ``enf_kwh_fixo`` keeps the fixed-demand figure beside it.  The
    per-feeder demand is one row per feeder, joined to the outages.
    """
    demand = curated_readings.groupBy("alimentador_id").agg(
        exact_mean(F.col("kw_demanda")).alias("_kw"))
    outages = regulated_outages(curated_events, rules)
    d = demand.select(F.col("alimentador_id").alias("_fid"), "_kw")
    j = outages.join(d, outages["alimentador_id"] == d["_fid"], "left")
    cust = F.col("clientes_afetados")
    hours = F.col("duracao_interrupcao_min") / 60.0
    kw = F.coalesce(F.col("_kw"), F.lit(rules.enf_kw_per_customer))
    agg = j.groupBy("alimentador_id").agg(
        smallest(*FEEDER_LABELS).alias("_l"),
        F.count(F.lit(1)).alias("num_interrupcoes"),
        F.sum(cust.cast("long")).alias("soma_clientes_afetados"),
        F.max(kw).alias("kw_por_cliente"),
        F.max(F.col("_kw").isNotNull()).alias("demanda_medida"),
        F.sum((cust * hours * kw).cast(SUM_DECIMAL)).alias("_e"),
        F.sum((cust * hours * rules.enf_kw_per_customer).cast(SUM_DECIMAL)).alias("_e_fixo"),
    )
    e = F.col("_e")
    return agg.select(
        "alimentador_id", "_l.*", "num_interrupcoes", "soma_clientes_afetados", "kw_por_cliente",
        "demanda_medida",
        rnd(e.cast("double"), 2).alias("enf_kwh"),
        rnd((e * F.lit(rules.enf_tariff).cast("decimal(10,4)")).cast("double"), 2).alias("enf_receita_perdida_rs"),
        rnd(F.col("_e_fixo").cast("double"), 2).alias("enf_kwh_fixo"))


def loss_trend_monthly(curated_readings: DataFrame, curated_events: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Commercial losses per feeder and UTC month: fraud losses by the month of the
    reading, energy-not-supplied losses by the month of the outage, their total
    and the loss-risk level.  A side without rows in a month counts 0; rows
    without a time form their own null month.  Two grouped aggregations joined
    on (feeder, year, month), null-safe.
    """
    d = F.col("delta_kwh_ajustado")
    suspect = F.col("is_suspeita_fraude")
    price = R.tariff(F.col("tipo_medidor"), rules)
    ts_r = F.col("ts_leitura")
    fraud = curated_readings.groupBy(
        "alimentador_id", utc_year(ts_r).alias("ano"), utc_month(ts_r).alias("mes")).agg(
        F.count(F.lit(1)).alias("total_leituras"),
        count_true(suspect & F.col("medidor_id").isNotNull()).alias("leituras_suspeitas"),
        exact_sum(F.when(suspect, d * rules.lost_revenue_factor * price).otherwise(F.lit(0.0))).alias("_rev"))
    ts_e = F.col("ts_evento")
    cust = F.col("clientes_afetados")
    enf = regulated_outages(curated_events, rules).groupBy(
        F.col("alimentador_id").alias("_fid"), utc_year(ts_e).alias("_ano"), utc_month(ts_e).alias("_mes")).agg(
        F.count(F.lit(1)).alias("num_interrupcoes"),
        F.sum((cust * (F.col("duracao_interrupcao_min") / 60.0) * rules.enf_kw_per_customer)
              .cast(SUM_DECIMAL)).alias("_e"))
    on = (fraud["alimentador_id"].eqNullSafe(enf["_fid"]) & fraud["ano"].eqNullSafe(enf["_ano"])
          & fraud["mes"].eqNullSafe(enf["_mes"]))
    j = fraud.join(enf, on, "full")
    zero = F.lit(0).cast("long")
    fraud_rs = F.coalesce(rnd(F.col("_rev"), 2), F.lit(0.0))
    enf_rs = F.coalesce(rnd((F.col("_e") * F.lit(rules.enf_tariff).cast("decimal(10,4)")).cast("double"), 2),
                        F.lit(0.0))
    out = j.select(
        F.coalesce("alimentador_id", "_fid").alias("alimentador_id"),
        F.coalesce("ano", "_ano").alias("ano"), F.coalesce("mes", "_mes").alias("mes"),
        F.coalesce("total_leituras", zero).alias("total_leituras"),
        F.coalesce("leituras_suspeitas", zero).alias("leituras_suspeitas"),
        fraud_rs.alias("receita_perdida_fraude_rs"),
        F.coalesce("num_interrupcoes", zero).alias("num_interrupcoes"),
        F.coalesce(rnd(F.col("_e").cast("double"), 2), F.lit(0.0)).alias("enf_kwh"),
        enf_rs.alias("enf_receita_perdida_rs"))
    out = out.withColumn("total_perda_estimada_rs",
                         rnd(F.col("receita_perdida_fraude_rs") + F.col("enf_receita_perdida_rs"), 2))
    return out.withColumn("nivel_risco_perda", R.loss_risk(F.col("total_perda_estimada_rs"), rules))


def monthly_results_in_force(curated_events: DataFrame, curated_readings: DataFrame, tariffs: DataFrame,
                             limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Continuity and revenue losses per feeder and UTC month, by the tariffs and limits in force at the time.

    A month counts for a feeder if it has outages or readings in it.  Limits are those of the month's
    first day, and tariffs those of the day of the reading or outage.  Without outages the indices are null.
    """
    keys = ["alimentador_id", "ano", "mes"]

    def monthly(rows: DataFrame, ts: str, lost: Column) -> DataFrame:
        return rows.groupBy("alimentador_id", utc_year(F.col(ts)).alias("ano"), utc_month(F.col(ts)).alias("mes")).agg(
            total(lost).alias("lost"))

    read = with_tariff(curated_readings, tariffs, F.col("tipo_medidor"), utc_date(F.col("ts_leitura")), rules)
    fraud = monthly(read, "ts_leitura", F.when(
        F.col("is_suspeita_fraude"), F.col("delta_kwh_ajustado") * rules.lost_revenue_factor * F.col("tarifa")))
    out = with_tariff(regulated_outages(curated_events, rules), tariffs, F.when(F.col("ts_evento").isNotNull(), rules.average_tariff_type),
                      utc_date(F.col("ts_evento")), rules)
    unsupplied = monthly(out, "ts_evento", F.col("clientes_afetados") * F.col("duracao_interrupcao_min") / 60
                         * rules.enf_kw_per_customer * F.col("tarifa"))
    indices = build_continuity(curated_events, curated_readings, rules)
    # One row per feeder and month from each side, brought together by one more aggregation.
    none = F.lit(None).cast("double")
    parts = [fraud.select(*keys, none.alias("dec"), none.alias("fec"), F.col("lost").alias("fraud"), none.alias("enf")),
             unsupplied.select(*keys, none.alias("dec"), none.alias("fec"), none.alias("fraud"), F.col("lost").alias("enf")),
             indices.select(*keys, F.col("dec_horas").alias("dec"), F.col("fec_vezes").alias("fec"), none.alias("fraud"), none.alias("enf"))]
    months = (parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("ano").isNotNull()).groupBy(*keys)
              .agg(*[F.max(c).alias(c) for c in ("dec", "fec", "fraud", "enf")])
              .withColumn("tipo_area", R.area_type(F.col("alimentador_id"), rules)))
    judged = in_force(months, limits, F.col("tipo_area"), F.make_date("ano", "mes", F.lit(1)), "tipo_area",
                      {"limite_dec_horas": "limite_dec_horas", "limite_fec_vezes": "limite_fec_vezes"})
    return judged.select(
        *keys, "tipo_area", F.col("dec").alias("dec_horas"), "limite_dec_horas",
        (F.col("dec") > F.col("limite_dec_horas")).alias("violacao_dec"), F.col("fec").alias("fec_vezes"),
        "limite_fec_vezes", (F.col("fec") > F.col("limite_fec_vezes")).alias("violacao_fec"),
        F.coalesce("fraud", F.lit(0.0)).alias("receita_perdida_fraude_rs"),
        F.coalesce("enf", F.lit(0.0)).alias("enf_receita_perdida_rs"))
