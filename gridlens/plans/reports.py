"""Analytical reports over the curated and gold tables.

Every report is one grouped aggregation or one ordered selection.  Orderings
end on the group key, so a report prints the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import count_true, exact_mean, exact_sum, rnd
from gridlens.operators.profiles import smallest, top_k, value_counts

# ------------------------------------------------------------ curated events


def event_value_counts(events: DataFrame) -> DataFrame:
    """Frequency of each value of the curated events' derived labels."""
    return value_counts(events, ["classe_aneel", "faixa_criticidade", "is_evento_climatico",
                                 "periodo_dia", "tipo_evento"])


def criticality_by_region(events: DataFrame) -> DataFrame:
    return (events.groupBy("regional").agg(
        exact_mean(F.col("score_criticidade")).alias("score_medio"),
        F.count(F.lit(1)).alias("total_eventos"),
        F.sum(F.col("clientes_afetados").cast("long")).alias("clientes_afetados"))
        .orderBy(F.col("score_medio").desc(), F.col("regional")))


def event_class_matrix(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (region, class, band) groups with the most customers affected."""
    keys = ["regional", "classe_aneel", "faixa_criticidade"]
    g = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("clientes_afetados").cast("long")).alias("clientes_afetados"),
        rnd(exact_mean(F.col("score_criticidade")), 1).alias("score_medio"),
        count_true(F.col("is_evento_climatico")).alias("eventos_climaticos"))
    return top_k(g, [F.col("clientes_afetados").desc_nulls_last(), *[F.col(c) for c in keys]], k)


def most_affected_feeders(events: DataFrame, rules: Rules = DEFAULT_RULES, k: int = 5) -> DataFrame:
    outages = events.filter(F.col("tipo_evento").isin(rules.equipment_failure, rules.outage_start))
    g = outages.groupBy("alimentador_id").agg(
        smallest("regional", "municipio").alias("_l"),
        F.count(F.lit(1)).alias("total_eventos"),
        F.sum(F.col("clientes_afetados").cast("long")).alias("total_clientes_afetados"),
        exact_mean(F.col("score_criticidade")).alias("score_medio"))
    g = g.select("alimentador_id", "_l.*", "total_eventos", "total_clientes_afetados", "score_medio")
    return top_k(g, [F.col("total_clientes_afetados").desc_nulls_last(), F.col("alimentador_id")], k)


# ---------------------------------------------------------- curated readings


def reading_value_counts(readings: DataFrame) -> DataFrame:
    return value_counts(readings, ["classe_tensao_aneel", "faixa_anomalia", "nivel_suspeita"])


def pair_counts(df: DataFrame, a: str, b: str, count_name: str) -> DataFrame:
    """Rows per (a, b) pair present, ordered by both."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_name)).orderBy(a, b)


def consumption_profile(readings: DataFrame) -> DataFrame:
    return readings.groupBy("tipo_medidor", "periodo_dia").agg(
        rnd(exact_mean(F.col("delta_kwh_ajustado")), 4).alias("kwh_medio"),
        rnd(exact_mean(F.col("kw_demanda")), 3).alias("demanda_media_kw"),
        F.count(F.lit(1)).alias("leituras")).orderBy("tipo_medidor", "periodo_dia")


def voltage_quality_by_region(readings: DataFrame) -> DataFrame:
    cls = F.col("classe_tensao_aneel")
    return (readings.groupBy("regional").agg(
        F.count(F.lit(1)).alias("total_leituras"),
        count_true(cls == "CRITICA").alias("tensao_critica"),
        count_true(cls == "PRECARIA").alias("tensao_precaria"),
        rnd(exact_mean(F.col("desvio_tensao_pct")), 2).alias("desvio_medio_pct"))
        .orderBy(F.col("tensao_critica").desc(), F.col("regional")))


def most_suspect_feeders(readings: DataFrame, k: int = 5) -> DataFrame:
    s = readings.filter(F.col("is_suspeita_fraude"))
    g = s.groupBy("alimentador_id").agg(
        smallest("regional", "municipio").alias("_l"),
        F.count(F.lit(1)).alias("suspeitas"),
        rnd(exact_mean(F.col("score_fraude")), 1).alias("score_medio"))
    g = g.select("alimentador_id", "_l.*", "suspeitas", "score_medio")
    return top_k(g, [F.col("suspeitas").desc(), F.col("alimentador_id")], k)


# ---------------------------------------------------------------- raw feeds


def raw_value_counts(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Frequency of each main label value in the decoded feeds, every delivery counted."""
    ev = value_counts(events, ["tipo_evento", "severidade", "regional"]).withColumn("fonte", F.lit("raw_events"))
    rd = value_counts(readings, ["tipo_medidor", "regional"]).withColumn("fonte", F.lit("raw_readings"))
    return ev.unionByName(rd).select("fonte", "coluna", "valor", "contagem")


def flagged_voltage_by_region(readings: DataFrame) -> DataFrame:
    return readings.groupBy("regional").agg(
        F.count(F.lit(1)).alias("leituras"),
        count_true(F.col("is_tensao_critica")).alias("criticas")).orderBy("regional")


def newest_delivery() -> list:
    """Newest delivery first: broker time, then partition, then offset, all descending."""
    return [F.col("_kafka_timestamp").desc(), F.col("_kafka_partition").desc(),
            F.col("_kafka_offset").desc()]


def latest_readings(readings: DataFrame, k: int = 20) -> DataFrame:
    cols = ["_kafka_timestamp", "_kafka_partition", "_kafka_offset", "medidor_id", "tipo_medidor",
            "alimentador_id", "kwh_ativo", "tensao_v", "is_possivel_fraude"]
    return top_k(readings.select(*cols), newest_delivery(), k)


def flagged_readings(readings: DataFrame) -> DataFrame:
    cols = ["_kafka_timestamp", "_kafka_partition", "_kafka_offset", "medidor_id", "cliente_id",
            "alimentador_id", "municipio", "kwh_ativo"]
    return readings.filter(F.col("is_possivel_fraude")).select(*cols).orderBy(*newest_delivery())


# ---------------------------------------------------------------- continuity


def continuity_summary(kpi: DataFrame) -> DataFrame:
    return kpi.agg(
        exact_mean(F.col("dec_horas")).alias("dec_medio_horas"),
        exact_mean(F.col("fec_vezes")).alias("fec_medio_vezes"),
        exact_mean(F.col("dec_minutos")).alias("dec_medio_minutos"),
        count_true(F.col("violacao_dec")).alias("violacoes_dec"),
        count_true(F.col("violacao_fec")).alias("violacoes_fec"),
        count_true(F.col("violacao_alguma")).alias("violacoes_total"),
        F.count(F.lit(1)).alias("total_registros"))


def violations_by_area(kpi: DataFrame) -> DataFrame:
    return kpi.groupBy("tipo_area").agg(
        F.count(F.lit(1)).alias("total"),
        count_true(F.col("violacao_dec")).alias("violacoes_dec"),
        count_true(F.col("violacao_fec")).alias("violacoes_fec"),
        rnd(exact_mean(F.col("dec_horas")), 3).alias("dec_medio"),
        rnd(exact_mean(F.col("fec_vezes")), 3).alias("fec_medio")).orderBy("tipo_area")


def continuity_by_region(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("regional").agg(
        rnd(exact_mean(F.col("dec_horas")), 4).alias("dec_medio_horas"),
        rnd(exact_mean(F.col("fec_vezes")), 4).alias("fec_medio_vezes"),
        rnd(exact_mean(F.col("pct_limite_dec")), 1).alias("pct_limite_dec_medio"),
        F.count(F.lit(1)).alias("alimentadores"),
        count_true(F.col("violacao_alguma")).alias("violacoes"))
        .orderBy(F.col("dec_medio_horas").desc(), F.col("regional")))


def compliance_matrix(kpi: DataFrame) -> DataFrame:
    keys = ["regional", "tipo_area", "semaforo_dec"]
    return (kpi.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("alimentadores"),
        rnd(exact_mean(F.col("dec_horas")), 3).alias("dec_medio_horas"),
        rnd(exact_mean(F.col("fec_vezes")), 3).alias("fec_medio_vezes"),
        rnd(exact_mean(F.col("pct_limite_dec")), 1).alias("uso_limite_dec_pct"),
        count_true(F.col("violacao_dec")).alias("violacoes_dec"),
        F.sum("num_interrupcoes").alias("total_interrupcoes"),
        F.sum("interrupcoes_climaticas").alias("interrupcoes_climaticas"))
        .orderBy(F.col("dec_medio_horas").desc(), *keys))


def dec_by_substation(kpi: DataFrame) -> DataFrame:
    return (kpi.groupBy("subestacao_id", "regional")
            .agg(exact_sum(F.col("dec_horas")).alias("dec_acumulado"))
            .orderBy(F.col("dec_acumulado").desc(), "subestacao_id", "regional"))


def worst_dec_months(kpi: DataFrame, k: int = 10) -> DataFrame:
    cols = ["alimentador_id", "ano", "mes", "regional", "municipio", "tipo_area", "dec_horas",
            "dec_minutos", "fec_vezes", "limite_dec_horas", "pct_limite_dec", "semaforo_dec",
            "violacao_dec", "num_interrupcoes"]
    return top_k(kpi.select(*cols), [F.col("dec_horas").desc_nulls_last(), F.col("alimentador_id"),
                                     F.col("ano"), F.col("mes")], k)


def dec_violations(kpi: DataFrame) -> DataFrame:
    """Feeder-months whose DEC is strictly above the limit, most over the limit first."""
    cols = ["alimentador_id", "ano", "mes", "municipio", "dec_horas", "limite_dec_horas",
            "pct_limite_dec"]
    return (kpi.filter(F.col("violacao_dec")).select(*cols)
            .orderBy(F.col("pct_limite_dec").desc(), "alimentador_id", "ano", "mes"))


def dec_light_by_region(kpi: DataFrame) -> DataFrame:
    return pair_counts(kpi, "regional", "semaforo_dec", "registros")


# -------------------------------------------------------------------- health


def health_by_region(health: DataFrame) -> DataFrame:
    cls = F.col("classificacao_saude")
    return (health.groupBy("regional").agg(
        rnd(exact_mean(F.col("indice_saude")), 1).alias("indice_medio"),
        F.count(F.lit(1)).alias("alimentadores"),
        count_true(cls == "CRITICO").alias("criticos"),
        count_true(cls == "ATENCAO").alias("atencao"),
        count_true(cls == "NORMAL").alias("normais"),
        rnd(exact_mean(F.col("mttr_min")), 1).alias("mttr_medio_min"),
        rnd(exact_mean(F.col("mtbf_horas")), 1).alias("mtbf_medio_horas"))
        .orderBy(F.col("indice_medio"), F.col("regional")))


def health_by_age(health: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return (health.withColumn("faixa_idade", R.age_band(F.col("se_idade_anos"), rules))
            .groupBy("faixa_idade").agg(
                rnd(exact_mean(F.col("indice_saude")), 1).alias("saude_media"),
                rnd(exact_mean(F.col("total_falhas")), 1).alias("falhas_media"),
                F.count(F.lit(1)).alias("alimentadores")).orderBy("faixa_idade"))


def health_matrix(health: DataFrame) -> DataFrame:
    return (health.groupBy("regional", "classificacao_saude").agg(
        F.count(F.lit(1)).alias("alimentadores"),
        rnd(exact_mean(F.col("indice_saude")), 1).alias("indice_medio"),
        rnd(exact_mean(F.col("total_falhas")), 1).alias("falhas_medio"),
        rnd(exact_mean(F.col("mttr_min")), 0).alias("mttr_medio_min"),
        F.sum("total_clientes_afetados").alias("clientes_afetados_total"))
        .orderBy("regional", "indice_medio", "classificacao_saude"))


def critical_assets(health: DataFrame, k: int = 10) -> DataFrame:
    cols = ["alimentador_id", "regional", "municipio", "indice_saude", "total_falhas", "mttr_min",
            "mtbf_horas", "eventos_criticos", "acao_recomendada", "prazo_intervencao_dias"]
    crit = health.filter(F.col("classificacao_saude") == "CRITICO").select(*cols)
    return top_k(crit, [F.col("indice_saude"), F.col("alimentador_id")], k)


def lowest_mtbf_feeders(mtbf: DataFrame, k: int = 5) -> DataFrame:
    return top_k(mtbf.select("alimentador_id", "mtbf_horas", "pares_falha"),
                 [F.col("mtbf_horas"), F.col("alimentador_id")], k)


# -------------------------------------------------------------------- losses


def losses_by_region(losses: DataFrame) -> DataFrame:
    return (losses.groupBy("regional").agg(
        rnd(exact_sum(F.col("receita_perdida_fraude_rs")), 2).alias("perda_fraude_rs"),
        rnd(exact_sum(F.col("enf_receita_perdida_rs")), 2).alias("perda_enf_rs"),
        rnd(exact_sum(F.col("total_perda_estimada_rs")), 2).alias("perda_total_rs"),
        rnd(exact_sum(F.col("kwh_total_reportado")), 2).alias("kwh_total"),
        rnd(exact_sum(F.col("enf_kwh")), 2).alias("enf_total_kwh"),
        F.count(F.lit(1)).alias("alimentadores"))
        .orderBy(F.col("perda_total_rs").desc(), F.col("regional")))


def loss_summary(losses: DataFrame) -> DataFrame:
    lvl = F.col("nivel_risco_perda")
    return losses.agg(
        rnd(exact_sum(F.col("total_perda_estimada_rs")), 2).alias("perda_total_rs"),
        rnd(exact_sum(F.col("receita_perdida_fraude_rs")), 2).alias("fraude_rs"),
        rnd(exact_sum(F.col("enf_receita_perdida_rs")), 2).alias("enf_rs"),
        rnd(exact_sum(F.col("enf_kwh")), 2).alias("enf_total_kwh"),
        rnd(exact_sum(F.col("kwh_estimado_desviado")), 2).alias("kwh_desviado"),
        F.count(F.lit(1)).alias("alimentadores_analisados"),
        count_true(lvl == "CRITICO").alias("risco_critico"),
        count_true(lvl == "ALTO").alias("risco_alto"))


def largest_losses(losses: DataFrame, k: int = 10) -> DataFrame:
    cols = ["alimentador_id", "regional", "municipio", "leituras_suspeitas", "pct_suspeitas",
            "kwh_estimado_desviado", "receita_perdida_fraude_rs", "enf_kwh",
            "enf_receita_perdida_rs", "total_perda_estimada_rs", "nivel_risco_perda"]
    return top_k(losses.select(*cols), [F.col("total_perda_estimada_rs").desc_nulls_last(),
                                        F.col("alimentador_id")], k)


def loss_risk_by_region(losses: DataFrame) -> DataFrame:
    return pair_counts(losses, "regional", "nivel_risco_perda", "alimentadores")


def losses_with_health(losses: DataFrame, health: DataFrame, k: int = 15) -> DataFrame:
    """Feeders at critical or high loss risk with the largest loss, beside their health."""
    risky = losses.filter(F.col("nivel_risco_perda").isin("CRITICO", "ALTO"))
    h = health.select(F.col("alimentador_id").alias("_fid"), "indice_saude", "classificacao_saude")
    j = risky.join(h, risky["alimentador_id"] == h["_fid"], "left")
    out = j.select(
        "regional", "alimentador_id", "municipio", "nivel_risco_perda",
        rnd(F.col("total_perda_estimada_rs"), 0).alias("perda_total_rs"),
        rnd(F.col("receita_perdida_fraude_rs"), 0).alias("perda_fraude_rs"),
        rnd(F.col("enf_receita_perdida_rs"), 0).alias("perda_enf_rs"),
        F.col("pct_suspeitas").alias("pct_fraude"),
        "indice_saude", "classificacao_saude",
        F.col("total_perda_estimada_rs").alias("_order"))
    return top_k(out, [F.col("_order").desc_nulls_last(), F.col("alimentador_id")], k).drop("_order")


# ----------------------------------------------------------------- scorecard


def feeder_scorecard(feeders: DataFrame, kpi: DataFrame, health: DataFrame,
                     losses: DataFrame) -> DataFrame:
    """One row per network feeder: its latest month's continuity, months in violation,
    asset health and commercial loss."""
    months = kpi.filter(F.col("ano").isNotNull())
    latest = months.groupBy("alimentador_id").agg(
        F.max_by(F.struct("ano", "mes", "dec_horas", "fec_vezes", "semaforo_dec"),
                 F.struct("ano", "mes")).alias("_m"),
        count_true(F.col("violacao_alguma")).alias("meses_em_violacao"))
    latest = latest.select(F.col("alimentador_id").alias("_k_fid"), "_m", "meses_em_violacao")
    h = health.select(F.col("alimentador_id").alias("_h_fid"), "indice_saude", "classificacao_saude")
    lo = losses.select(F.col("alimentador_id").alias("_l_fid"), "total_perda_estimada_rs",
                       "nivel_risco_perda")
    f = feeders.select(F.col("id").alias("alimentador_id"), "subestacao_id", "tipo_area", "num_clientes")
    j = (f.join(latest, f["alimentador_id"] == latest["_k_fid"], "left")
         .join(h, f["alimentador_id"] == h["_h_fid"], "left")
         .join(lo, f["alimentador_id"] == lo["_l_fid"], "left"))
    return j.select(
        "alimentador_id", "subestacao_id", "tipo_area", "num_clientes",
        F.col("_m.ano").alias("ultimo_ano"), F.col("_m.mes").alias("ultimo_mes"),
        F.col("_m.dec_horas").alias("dec_horas"), F.col("_m.fec_vezes").alias("fec_vezes"),
        F.col("_m.semaforo_dec").alias("semaforo_dec"),
        F.coalesce(F.col("meses_em_violacao"), F.lit(0)).cast("long").alias("meses_em_violacao"),
        "indice_saude", "classificacao_saude", "total_perda_estimada_rs", "nivel_risco_perda")
