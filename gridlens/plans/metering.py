"""What meters measured, and didn't: missing intervals, lasting drops, and load by hour of the day."""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R
from gridlens.functions.numeric import exact_mean, exact_sum
from gridlens.functions.timeparts import local_date, parse_iso_utc, utc_date, utc_hour

#: Length of a meter's interval.
INTERVAL_US = 900 * 1_000_000


def _timed(latest: DataFrame) -> DataFrame:
    """Readings that belong to a meter and a time, with ``ts_leitura``."""
    return (latest.withColumn("ts_leitura", parse_iso_utc(F.col("timestamp_leitura")))
            .where(F.col("medidor_id").isNotNull() & F.col("ts_leitura").isNotNull()))


# ---------------------------------------------------------- missing intervals


def known_intervals(latest: DataFrame) -> DataFrame:
    """(medidor_id, intervalo, kwh): energy by quarter hour, numbered from the epoch, where one was measured.

    A reading belongs to the quarter hour nearest to its time, the later one if two are equally near.
    """
    quarter = F.floor((F.unix_micros("ts_leitura") + INTERVAL_US // 2) / INTERVAL_US)
    return (_timed(latest).where(F.col("kwh_ativo").isNotNull())
            .groupBy("medidor_id", quarter.alias("intervalo")).agg(exact_sum(F.col("kwh_ativo")).alias("kwh")))


def interval_start(interval: Column) -> Column:
    return F.timestamp_micros(interval * F.lit(INTERVAL_US))


def missing_intervals(known: DataFrame, most: int) -> DataFrame:
    """Every gap between two known intervals of a meter: its start, length, and the energy missing.

    A gap of up to ``most`` intervals is taken to lie on the straight line between its neighbours; the energy of a
    longer one is null.  ``antes`` and ``depois`` are the neighbours' energies.
    """
    following = Window.partitionBy("medidor_id").orderBy("intervalo")
    gap = F.lead("intervalo").over(following) - F.col("intervalo") - 1
    gaps = known.select("medidor_id", (F.col("intervalo") + 1).alias("intervalo"), gap.alias("faltantes"), F.col("kwh").alias("antes"),
                        F.lead("kwh").over(following).alias("depois")).where(F.col("faltantes") > 0)
    return gaps.withColumns({"inicio": interval_start(F.col("intervalo")),
                             "kwh_estimado": F.when(F.col("faltantes") <= most, (F.col("antes") + F.col("depois")) / 2 * F.col("faltantes"))})


def complete_energy(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measured and estimated intervals and their energy, per meter and local day."""
    known = known_intervals(latest)
    step = F.explode(F.sequence(F.lit(1).cast("long"), F.col("faltantes")))
    line = F.col("antes") + (F.col("depois") - F.col("antes")) * F.col("passo") / (F.col("faltantes") + 1)
    filled = (missing_intervals(known, rules.most_estimated_intervals).where(F.col("kwh_estimado").isNotNull())
              .withColumn("passo", step).select("medidor_id", (F.col("intervalo") + F.col("passo") - 1).alias("intervalo"), line.alias("kwh")))
    both = known.withColumn("medido", F.lit(True)).unionByName(filled.withColumn("medido", F.lit(False)))
    energy = lambda kind: F.coalesce(exact_sum(F.when(kind, F.col("kwh"))), F.lit(0.0))
    measured = F.col("medido")
    return (both.groupBy("medidor_id", local_date(interval_start(F.col("intervalo")), rules.local_zone).alias("dia")).agg(
        F.count_if(measured).alias("intervalos_medidos"), F.count_if(~measured).alias("intervalos_estimados"),
        energy(measured).alias("kwh_medido"), energy(~measured).alias("kwh_estimado")))


# --------------------------------------------------------------- lasting drops


def lasting_drops(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Meters whose consumption fell to a lasting lower level, and since when.

    Each reading is taken relative to the mean of its meter type and hour, so that nights and seasons of
    the day don't count as drops.  The cumulative sum of what a meter's readings are above their mean
    peaks where the level falls; the peak, scaled by the deviation, tells a fall from chance.
    """
    readings = _timed(latest).where(F.col("kwh_ativo").isNotNull()).select(
        "medidor_id", "leitura_id", "ts_leitura", "kwh_ativo", F.struct("tipo_medidor", utc_hour(F.col("ts_leitura")).alias("hora")).alias("_usual"))
    usual = readings.groupBy("_usual").agg(exact_mean(F.col("kwh_ativo")).alias("_mean"))
    relative = F.coalesce(F.try_divide("kwh_ativo", "_mean"), F.lit(0.0))
    rated = readings.join(usual, "_usual").withColumn("_r", relative)

    meter = Window.partitionBy("medidor_id")
    in_order = meter.orderBy("ts_leitura", "leitura_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rated.select("medidor_id", F.row_number().over(in_order).alias("k"), F.lead("ts_leitura").over(in_order).alias("inicio"),
                        F.sum("_r").over(so_far).alias("before"), F.sum("_r").over(meter).alias("all"), F.count("_r").over(meter).alias("n"),
                        F.stddev_samp("_r").over(meter).alias("s"), (F.max("_r").over(meter) > F.min("_r").over(meter)).alias("varies"))
    excess = (F.col("before") - F.col("k") * F.col("all") / F.col("n")) / (F.col("s") * F.sqrt("n"))
    peak = F.max_by(F.struct("k", "n", "inicio", "before", "all", "excess"), F.struct("excess", -F.col("k")))
    peaks = (sums.where((F.col("k") < F.col("n")) & F.col("varies")).withColumn("excess", excess)
             .groupBy("medidor_id").agg(peak.alias("p")).where(F.col("p.excess") >= rules.lasting_drop_score))
    after = F.col("p.n") - F.col("p.k")
    return peaks.select("medidor_id", F.col("p.inicio").alias("inicio_queda"), F.col("p.k").cast("long").alias("leituras_antes"),
                        after.alias("leituras_depois"), (F.col("p.before") / F.col("p.k")).alias("consumo_relativo_antes"),
                        ((F.col("p.all") - F.col("p.before")) / after).alias("consumo_relativo_depois"), F.col("p.excess").alias("indice_mudanca"))


# ------------------------------------------------------------ load percentiles

#: Size of the quantile sketches. It keeps ranks within 0.5 percent, also after merges.
SKETCH_K = 800
#: Percentiles of each measure.
PERCENTILES = {"demanda": ((0.5, "demanda_p50_kw"), (0.95, "demanda_p95_kw")), "tensao": ((0.05, "tensao_p05_pct"), (0.95, "tensao_p95_pct"))}


def load_summaries(latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per feeder, hour and UTC day: the number of readings, and sketches of demand and relative voltage.

    A sketch takes a few kilobytes however many readings it stands for.
    """
    timed = latest.withColumn("ts_leitura", parse_iso_utc(F.col("timestamp_leitura"))).where(F.col("ts_leitura").isNotNull())
    voltage = 100 * F.col("tensao_v") / R.nominal_voltage(F.col("tipo_medidor"), rules)
    ts = F.col("ts_leitura")
    return (timed.select("alimentador_id", utc_hour(ts).alias("hora"), utc_date(ts).alias("dia"), F.col("kw_demanda").alias("demanda"), voltage.alias("tensao"))
            .groupBy("alimentador_id", "hora", "dia").agg(
                F.count(F.lit(1)).alias("leituras"), *[F.kll_sketch_agg_double(c, SKETCH_K).alias(c) for c in PERCENTILES]))


def load_percentiles(summaries: DataFrame, since: Optional[dt.date] = None, until: Optional[dt.date] = None) -> DataFrame:
    """Percentiles of demand and relative voltage per feeder and hour, over the days from ``since`` to ``until``.

    Only the summaries are read.  Null where no reading had a value.
    """
    for limit, within in ((since, F.col("dia") >= F.lit(since)), (until, F.col("dia") <= F.lit(until))):
        summaries = summaries if limit is None else summaries.where(within)
    merged = summaries.groupBy("alimentador_id", "hora").agg(
        F.sum("leituras").alias("leituras"), *[F.kll_merge_agg_double(c, SKETCH_K).alias(c) for c in PERCENTILES])
    filled = lambda c: F.kll_sketch_get_n_double(c) > 0
    return merged.select("alimentador_id", "hora", "leituras", *[
        F.when(filled(c), F.kll_sketch_get_quantile_double(c, F.lit(p))).alias(name) for c, ps in PERCENTILES.items() for p, name in ps])
