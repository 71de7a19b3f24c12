"""Asset health per feeder: failure counts, repair times, time between failures and a
0-100 health index with a class, an action and a deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import count_true, exact_mean, rnd
from gridlens.functions.timeparts import SECONDS_PER_DAY, epoch_seconds, utc_month, utc_year
from gridlens.operators.profiles import smallest

FAILURE_METRIC_COLUMNS = [
    "alimentador_id", "subestacao_id", "regional", "municipio", "se_capacidade_mva",
    "se_idade_anos", "total_falhas", "falhas_equipamento", "religamentos", "alarmes_sobrecarga",
    "alarmes_temperatura", "total_clientes_afetados", "media_clientes_por_evento", "mttr_min",
    "duracao_max_min", "score_criticidade_medio", "falhas_climaticas", "falhas_tecnicas",
    "eventos_criticos", "eventos_altos",
]


def failure_metrics(curated_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Failure-type events per feeder over all history, in one aggregation."""
    t = F.col("tipo_evento")
    failures = curated_events.filter(t.isin(*rules.failure_types))
    cust = F.col("clientes_afetados")
    dur = F.col("duracao_interrupcao_min")
    return failures.groupBy("alimentador_id").agg(
        smallest("subestacao_id", "regional", "municipio", "se_capacidade_mva",
                 "se_idade_anos").alias("_l"),
        F.count(F.lit(1)).alias("total_falhas"),
        count_true(t == "FALHA_EQUIPAMENTO").alias("falhas_equipamento"),
        count_true(t == "RELIGAMENTO_AUTOMATICO").alias("religamentos"),
        count_true(t == "ALARME_SOBRECARGA").alias("alarmes_sobrecarga"),
        count_true(t == "ALARME_TEMPERATURA").alias("alarmes_temperatura"),
        F.sum(cust.cast("long")).alias("total_clientes_afetados"),
        exact_mean(cust).alias("media_clientes_por_evento"),
        exact_mean(dur).alias("mttr_min"),
        F.max(dur).alias("duracao_max_min"),
        exact_mean(F.col("score_criticidade")).alias("score_criticidade_medio"),
        count_true(F.col("is_evento_climatico")).alias("falhas_climaticas"),
        count_true(~F.col("is_evento_climatico")).alias("falhas_tecnicas"),
        count_true(F.col("severidade") == "CRITICO").alias("eventos_criticos"),
        count_true(F.col("severidade") == "ALTO").alias("eventos_altos"),
    ).select("alimentador_id", "_l.*", *FAILURE_METRIC_COLUMNS[6:])


def feeder_mtbf(curated_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean time between equipment failures per feeder, in hours.

    The gaps between consecutive failures, in whole seconds, telescope: their
    sum is the last failure's second minus the first's.  The mean gap is that
    span over the number of gaps, so a plain aggregation replaces a sorted
    window and a feeder with many failures needs no single-task sort.
    """
    fails = curated_events.filter((F.col("tipo_evento") == rules.equipment_failure)
                                  & F.col("ts_evento").isNotNull())
    secs = epoch_seconds(F.col("ts_evento"))
    per = fails.groupBy("alimentador_id").agg(
        F.min(secs).alias("_first"), F.max(secs).alias("_last"),
        (F.count(F.lit(1)) - 1).alias("pares_falha"))
    return per.filter(F.col("pares_falha") >= 1).select(
        "alimentador_id",
        rnd((F.col("_last") - F.col("_first")) / 3600.0 / F.col("pares_falha"), 2).alias("mtbf_horas"),
        "pares_falha")


ASSET_HEALTH_COLUMNS = FAILURE_METRIC_COLUMNS + [
    "mtbf_horas", "score_frequencia", "score_mttr", "score_criticos", "score_mtbf",
    "score_impacto", "indice_saude", "classificacao_saude", "acao_recomendada",
    "prazo_intervencao_dias", "versao_gold",
]


def asset_health(metrics: DataFrame, mtbf: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Five component scores, the health index and its class, action and deadline."""
    m = mtbf.select(F.col("alimentador_id").alias("_fid"), F.col("mtbf_horas").alias("_mtbf"))
    j = metrics.join(m, metrics["alimentador_id"] == m["_fid"], "left")
    fp, fs = rules.health_frequency
    rp, rs = rules.health_mttr
    cp, cs = rules.health_critical
    bp, bs = rules.health_mtbf
    ip, is_ = rules.health_impact
    out = j.withColumn("mtbf_horas", F.coalesce(F.col("_mtbf"), F.lit(0.0))).withColumns({
        "score_frequencia": R.falling_score(F.col("total_falhas"), fp, fs),
        "score_mttr": R.falling_score(F.col("mttr_min"), rp, rs),
        "score_criticos": R.falling_score(F.col("eventos_criticos"), cp, cs),
        "score_mtbf": R.rising_score(F.col("mtbf_horas"), bp, bs),
        "score_impacto": R.falling_score(F.col("total_clientes_afetados"), ip, is_),
    })
    out = out.withColumn("indice_saude", rnd(
        F.col("score_frequencia") + F.col("score_mttr") + F.col("score_criticos")
        + F.col("score_mtbf") + F.col("score_impacto"), 1))
    cls, days = R.health_class(F.col("indice_saude"), rules)
    out = out.withColumns({"classificacao_saude": cls, "prazo_intervencao_dias": days})
    out = out.withColumns({
        "acao_recomendada": R.lookup(F.col("classificacao_saude"), rules.health_actions,
                                     rules.health_actions["NORMAL"]),
        "versao_gold": F.lit(rules.gold_version),
    })
    return out.select(*ASSET_HEALTH_COLUMNS)


def build_health(curated_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return asset_health(failure_metrics(curated_events, rules), feeder_mtbf(curated_events, rules),
                        rules)


def health_trend_monthly(curated_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The health index per feeder and UTC month of the failure, and its change from
    the feeder's previous month with failures.

    Each month is scored with the same five components as the all-history
    table (failures, mean repair time, critical events, time between
    equipment failures, customers affected); events without a time form their
    own group with no change.  The time between failures counts the gaps that
    end in the month, wherever they began.  A month in which none ends has the
    time from the last failure, or else from its own start, to its end, so a
    quiet month never scores as a bad one.  One aggregation per feeder and
    month, then a window over each feeder's months, a few dozen rows.
    """
    t = F.col("tipo_evento")
    failures = curated_events.filter(t.isin(*rules.failure_types)).withColumns({
        "ano": utc_year(F.col("ts_evento")), "mes": utc_month(F.col("ts_evento"))})
    secs = F.when((t == rules.equipment_failure) & F.col("ts_evento").isNotNull(),
                  epoch_seconds(F.col("ts_evento")))
    g = failures.groupBy("alimentador_id", "ano", "mes").agg(
        smallest("subestacao_id", "regional", "municipio").alias("_l"),
        F.count(F.lit(1)).alias("total_falhas"),
        count_true(F.col("severidade") == "CRITICO").alias("eventos_criticos"),
        exact_mean(F.col("duracao_interrupcao_min")).alias("mttr_min"),
        F.sum(F.col("clientes_afetados").cast("long")).alias("total_clientes_afetados"),
        F.min(secs).alias("_first"), F.max(secs).alias("_last"), F.count(secs).alias("_n"))
    dated = F.col("ano").isNotNull()
    w = Window.partitionBy("alimentador_id", dated).orderBy("ano", "mes")
    g = g.withColumn("_before", F.last("_last", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    gaps = F.col("_n") - F.col("_before").isNull().cast("int")
    month = F.make_date("ano", "mes", F.lit(1))
    start, end = (F.unix_date(d) * SECONDS_PER_DAY for d in (month, F.add_months(month, 1)))
    mtbf = F.when(gaps > 0, (F.col("_last") - F.coalesce("_before", "_first")) / 3600.0 / gaps) \
        .otherwise((end - F.coalesce(F.col("_before"), start)) / 3600.0)
    fp, fs = rules.health_frequency
    rp, rs = rules.health_mttr
    cp, cs = rules.health_critical
    bp, bs = rules.health_mtbf
    ip, is_ = rules.health_impact
    out = g.withColumn("mtbf_horas", F.coalesce(rnd(mtbf, 2), F.lit(0.0))).withColumn("indice_saude", rnd(
        R.falling_score(F.col("total_falhas"), fp, fs) + R.falling_score(F.col("mttr_min"), rp, rs)
        + R.falling_score(F.col("eventos_criticos"), cp, cs) + R.rising_score(F.col("mtbf_horas"), bp, bs)
        + R.falling_score(F.col("total_clientes_afetados"), ip, is_), 1))
    cls, _ = R.health_class(F.col("indice_saude"), rules)
    out = out.withColumns({
        "classificacao_saude": cls,
        "variacao_indice": F.when(dated, rnd(F.col("indice_saude") - F.lag("indice_saude").over(w), 1)),
    })
    return out.select("alimentador_id", "ano", "mes", "_l.*", "total_falhas", "eventos_criticos", "mttr_min",
                      "total_clientes_afetados", "mtbf_horas", "indice_saude", "classificacao_saude",
                      "variacao_indice")
