"""What each meter and customer used, owes and went without, and which meters to inspect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import count_true, exact_sum
from gridlens.functions.timeparts import local_date, parse_iso_utc
from gridlens.operators.validity import in_force
from gridlens.plans.readings import peer_scores


def total(value: Column) -> Column:
    """Sum of non-null values, 0 without any."""
    return F.coalesce(exact_sum(value), F.lit(0.0))


def with_tariff(rows: DataFrame, tariffs: DataFrame, meter_type: Column, on: Column,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``rows`` with ``tarifa``, the price of a kWh for a meter type on a date.

    A type without a tariff in force pays the average one, and the default where that is missing too.
    """
    own = in_force(rows.withColumn("_day", on), tariffs, meter_type, F.col("_day"), "tipo_medidor",
                   {"tarifa_rs_kwh": "_own"})
    average = in_force(own, tariffs, F.when(F.col("_own").isNull(), rules.average_tariff_type), F.col("_day"),
                       "tipo_medidor", {"tarifa_rs_kwh": "_average"})
    price = F.coalesce("_own", "_average", F.lit(rules.tariff_default))
    return average.withColumn("tarifa", price).drop("_day", "_own", "_average")


def _by_local_day(latest: DataFrame, rules: Rules) -> DataFrame:
    day = local_date(parse_iso_utc(F.col("timestamp_leitura")), rules.local_zone)
    return latest.withColumn("_local", day).where(F.col("_local").isNotNull()).withColumns(
        {"ano": F.year("_local"), "mes": F.month("_local")})


def monthly_meter_bills(latest: DataFrame, tariffs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Energy and its price per meter and local month, at the tariff in force on the day of use.

    ``kwh_ativo`` is the energy of its own interval and is summed.  Readings without a meter or a
    time can't be billed and are left out.
    """
    kwh = F.col("kwh_ativo")
    days = _by_local_day(latest.where(F.col("medidor_id").isNotNull()), rules)
    return with_tariff(days, tariffs, F.col("tipo_medidor"), F.col("_local"), rules).groupBy("medidor_id", "ano", "mes").agg(
        F.count(F.lit(1)).alias("leituras"),
        count_true(kwh.isNull()).alias("leituras_sem_energia"),
        total(kwh).alias("kwh_total"),
        total(F.when(F.col("is_leitura_estimada"), kwh)).alias("kwh_estimado"),
        total(kwh * F.col("tarifa")).alias("valor_rs"))


def customer_interruptions_monthly(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hours without supply and interruptions per customer and local month, as their meters recorded them."""
    return _by_local_day(latest.where(F.col("cliente_id").isNotNull()), rules).groupBy("cliente_id", "ano", "mes").agg(
        F.count(F.lit(1)).alias("leituras"),
        (F.coalesce(F.sum(F.col("duracao_interrupcao_min").cast("long")), F.lit(0)) / 60).alias("horas_sem_energia"),
        F.coalesce(F.sum(F.col("num_interrupcoes").cast("long")), F.lit(0)).alias("interrupcoes"))


def meters_to_inspect(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Meters with readings that look like fraud, by the revenue at stake, largest first.

    Each reading's interval energy is scored against its peers as it is, without differencing:
    far below their mean, flagged by the head-end, or far from the usual.
    """
    kwh = F.col("kwh_ativo")
    scored = peer_scores(latest.withColumns({"delta_kwh_ajustado": kwh,
                                             "ts_leitura": parse_iso_utc(F.col("timestamp_leitura"))}), rules)
    score = R.fraud_score(kwh, F.col("media_kwh_alim"), F.lit(False), F.col("is_possivel_fraude"),
                          F.col("score_anomalia"), rules)
    suspect = F.col("_score") >= rules.fraud_suspect_score
    when_suspect = F.when(suspect, F.col("ts_leitura"))
    lost = kwh * rules.lost_revenue_factor * R.tariff(F.col("tipo_medidor"), rules)
    return (scored.where(F.col("medidor_id").isNotNull()).withColumn("_score", score).groupBy("medidor_id").agg(
        F.count(F.lit(1)).alias("leituras"),
        count_true(suspect).alias("leituras_suspeitas"),
        F.max("_score").alias("score_maximo"),
        F.min(when_suspect).alias("primeira_suspeita"),
        F.max(when_suspect).alias("ultima_suspeita"),
        total(F.when(suspect, kwh)).alias("kwh_suspeito"),
        total(F.when(suspect, lost)).alias("receita_perdida_rs"))
        .where(F.col("leituras_suspeitas") > 0).orderBy(F.desc("receita_perdida_rs"), "medidor_id"))
