"""Months to restate, unexplained interruptions and the energy forecast."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedsamples import DATA_DIR, utc
from gridlens import jobs
from gridlens.plans import events, forecast

KPI = ["alimentador_id", "ano", "mes", "dec_horas", "fec_vezes", "violacao_alguma"]


def test_energy_forecast_beats_the_mean_on_held_out_days(spark):
    measured = jobs.Inputs(spark, os.path.join(DATA_DIR, "sf0.1")).latest_readings.withColumn(
        "ts_leitura", events.parse_iso_utc(F.col("timestamp_leitura"))).select("tipo_medidor", "kwh_ativo", "ts_leitura").cache()
    expected = forecast.forecast_class_energy(measured).cache()
    error = forecast.energy_forecast_error(expected, measured).first()
    assert 0 < error.error <= 0.95 * error.constant_error
    classes = measured.where(F.col("tipo_medidor").isNotNull()).select("tipo_medidor").distinct().count()
    assert expected.count() == classes * 336 == expected.select("tipo_medidor", "hora").distinct().count()


def test_energy_forecast_of_few_readings(spark):
    columns = "tipo_medidor string, ts_leitura timestamp, kwh_ativo double"
    rows = [("OLD", utc(2026, 1, 1, 5, 30), 2.0), ("NEW", utc(2026, 1, 20, 7, 59), 4.0), ("NEW", utc(2026, 1, 20, 7, 1), 2.0),
            ("ODD", utc(2026, 1, 20, 7), float("nan")), (None, utc(2026, 2, 1), 1.0), ("OLD", None, 1.0), ("OLD", utc(2026, 2, 1), None)]
    out = forecast.forecast_class_energy(spark.createDataFrame(rows, columns)).collect()
    assert len(out) == 3 * 336 and all(0 <= r.kwh_previsto < float("inf") for r in out)
    assert (min(r.hora for r in out), max(r.hora for r in out)) == (utc(2026, 1, 13, 8), utc(2026, 1, 27, 7))
    [real] = [r for r in out if r.tipo_medidor == "NEW" and r.leituras]
    assert (real.hora, real.leituras, real.kwh_real, real.kwh_previsto) == (utc(2026, 1, 20, 7), 2, 3.0, 2.0)
    assert {round(r.kwh_previsto, 9) for r in out if r.tipo_medidor == "OLD"} == {2.0}
    assert forecast.forecast_class_energy(spark.createDataFrame([], columns)).count() == 0
