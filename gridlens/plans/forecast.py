"""What to expect: equipment failures per feeder, and the hourly energy of each class of customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions.numeric import exact_mean, exact_sum

HORIZON_DAYS = 28
DAY_MICROS = 86_400_000_000

#: Days that energy is forecast for, as many as are held out to check the forecast.
ENERGY_DAYS = 7
#: A class's own hour of day counts as much as the network's once it holds so many readings.
SHAPE_READINGS = 100


def expected_failures(count: Column, first: Column, until: Column) -> Column:
    """Failures expected over the horizon for a feeder with ``count`` failures until a time.

    A feeder's own count is drawn towards the network's mean by the share of the counts' variance
    that chance alone explains (Poisson counts with gamma rates, fitted by moments).
    """
    network = Window.partitionBy()  # one row per feeder
    mean, variance = F.avg(count).over(network), F.coalesce(F.var_samp(count).over(network), F.lit(0.0))
    own = F.when(variance > mean, 1 - mean / variance).otherwise(F.lit(0.0))
    days = F.greatest((F.unix_micros(until) - F.unix_micros(first)) / DAY_MICROS, F.lit(1.0))
    return F.coalesce((mean + own * (count - mean)) * HORIZON_DAYS / days, F.lit(0.0))


def forecast_failures(curated_events: DataFrame, feeders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per feeder of the network: failures in the last 28 days, their estimate from what came before,
    and the forecast for the next 28 days.  All zero without events."""
    last = curated_events.agg(F.max("ts_evento")).first()[0]
    end = F.lit(last).cast("timestamp")
    cut = F.lit(last and last - dt.timedelta(days=HORIZON_DAYS)).cast("timestamp")
    failed = curated_events.where((F.col("tipo_evento") == rules.equipment_failure) & F.col("ts_evento").isNotNull())
    counts = failed.groupBy("alimentador_id").agg(
        F.count(F.when(F.col("ts_evento") <= cut, 1)).alias("before"),
        F.count(F.when(F.col("ts_evento") > cut, 1)).alias("after"),
        F.min("ts_evento").alias("first"))
    known = feeders.select(F.col("id").alias("feeder")).join(counts, F.col("feeder") == F.col("alimentador_id"), "left")
    before, after = F.coalesce("before", F.lit(0)), F.coalesce("after", F.lit(0))
    first = F.min("first").over(Window.partitionBy())
    return known.select(
        F.col("feeder").alias("alimentador_id"), after.cast("long").alias("falhas_reais"),
        expected_failures(before, first, cut).alias("falhas_estimadas"),
        expected_failures(before + after, first, end).alias("falhas_previstas"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the estimates over the last 28 days, beside that of the same figure for every feeder."""
    mean = F.avg("falhas_estimadas").over(Window.partitionBy())
    square = lambda c: F.avg((c - F.col("falhas_reais")) ** 2)
    return forecast.withColumn("_mean", mean).agg(square(F.col("falhas_estimadas")).alias("error"),
                                                  square(F.col("_mean")).alias("constant_error"))


def with_usual_energy(clock: DataFrame, readings: str, energy: str, name: str) -> DataFrame:
    """``clock`` with ``name``, the energy to expect of a reading of a class at an hour of day.

    ``clock`` has a row per class and hour of day, with its number of readings and their energy.
    A class's mean is shaped by its own hours, which are drawn towards the whole network's where it
    has few readings.  A class without readings gets the network's mean, and 0 where there are none.
    """
    own, hour, network = Window.partitionBy("tipo_medidor"), Window.partitionBy("hora_dia"), Window.partitionBy()
    mean = lambda window: F.try_divide(F.sum(energy).over(window), F.sum(readings).over(window))
    levels = clock.withColumn("_level", mean(own)).withColumn("_relative", F.try_divide(F.col(energy), F.col("_level")))
    counted = F.when(F.col("_relative").isNotNull(), F.col(readings))
    shape = F.coalesce(F.try_divide(F.sum("_relative").over(hour), F.sum(counted).over(hour)), F.lit(1.0))
    usual = (F.col(energy) + SHAPE_READINGS * F.col("_level") * shape) / (F.col(readings) + SHAPE_READINGS)
    return levels.withColumn(name, F.greatest(F.coalesce(usual, mean(network), F.lit(0.0)), F.lit(0.0))).drop("_level", "_relative")


def forecast_class_energy(readings: DataFrame) -> DataFrame:
    """Mean energy of a reading per class and UTC hour: the last seven days beside their estimate, and the next seven.

    Estimates for the last seven days use only what came before them.  Readings without a class,
    energy or time are left out; only finite energy is learned from.  Without readings there are no rows.
    """
    kwh, span = F.col("kwh_ativo"), 24 * ENERGY_DAYS
    hours = (readings.where(F.col("tipo_medidor").isNotNull() & kwh.isNotNull() & F.col("ts_leitura").isNotNull())
             .withColumn("_hour", F.floor(F.unix_seconds("ts_leitura") / 3600)))
    last = hours.agg(F.max("_hour")).first()[0] or 0
    end, cut = last + 1, last + 1 - span
    usable = F.when(F.abs(kwh) < float("inf"), kwh)
    hourly = hours.groupBy("tipo_medidor", "_hour").agg(
        F.count(F.lit(1)).alias("leituras"), exact_mean(kwh).alias("kwh_real"),
        F.count(usable).alias("_n"), F.coalesce(exact_sum(usable), F.lit(0.0)).alias("_kwh"))

    before = F.col("_hour") < cut
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    known = hourly.groupBy("tipo_medidor", F.pmod("_hour", F.lit(24)).alias("hora_dia")).agg(
        total(F.when(before, F.col("_n"))).alias("n_before"), total(F.when(before, F.col("_kwh"))).alias("kwh_before"),
        total("_n").alias("n_all"), total("_kwh").alias("kwh_all"))
    clock = (hourly.select("tipo_medidor").distinct()
             .withColumn("hora_dia", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
             .join(known, ["tipo_medidor", "hora_dia"], "left").na.fill(0))
    usual = with_usual_energy(with_usual_energy(clock, "n_before", "kwh_before", "estimate"), "n_all", "kwh_all", "forecast")

    first = cut + F.pmod(F.col("hora_dia") - cut, F.lit(24))
    grid = usual.withColumn("_hour", F.explode(F.sequence(first, first + 24 * (2 * ENERGY_DAYS - 1), F.lit(24).cast("long"))))
    return grid.join(hourly, ["tipo_medidor", "_hour"], "left").select(
        "tipo_medidor", F.timestamp_seconds(F.col("_hour") * 3600).alias("hora"), F.coalesce("leituras", F.lit(0)).cast("long").alias("leituras"),
        "kwh_real", F.when(F.col("_hour") < end, F.col("estimate")).otherwise(F.col("forecast")).alias("kwh_previsto"))


def energy_forecast_error(forecast: DataFrame, readings: DataFrame) -> DataFrame:
    """Squared error of the estimates, relative to each class's mean before them, beside that of the mean itself."""
    start = forecast.agg(F.min("hora")).first()[0]
    means = (readings.where((F.col("ts_leitura") < F.lit(start).cast("timestamp")) & F.col("tipo_medidor").isNotNull())
             .groupBy("tipo_medidor").agg(exact_mean(F.col("kwh_ativo")).alias("_mean")))
    square = lambda c: F.sum(F.col("leituras") * F.try_divide(c - F.col("kwh_real"), F.col("_mean")) ** 2)
    return forecast.join(means, "tipo_medidor").where(F.col("kwh_real").isNotNull()).agg(
        square(F.col("kwh_previsto")).alias("error"), square(F.col("_mean")).alias("constant_error"))
