"""Learned and approximate jobs: checked by held-out accuracy and error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedsamples import DATA_DIR
from gridlens import jobs
from gridlens.jobs import Inputs
from gridlens.plans.fraud_model import fit_fraud_flag_model


def test_fraud_flag_model_ranks_held_out_meters(spark):
    folder = os.path.join(DATA_DIR, "sf0.01")
    model = fit_fraud_flag_model(Inputs(spark, folder).curated_readings)
    assert model.held_out_auc >= 0.8
    scores = model.scores
    meters = Inputs(spark, folder).curated_readings.filter(F.col("medidor_id").isNotNull()) \
        .select("medidor_id").distinct().count()
    assert scores.count() == meters
    assert scores.filter((F.col("probabilidade") < 0) | (F.col("probabilidade") > 1)).count() == 0


def test_approx_customers_within_bound(spark, sample_dir):
    approx = jobs.approx_customers_per_feeder(spark, sample_dir)
    exact = (Inputs(spark, sample_dir).curated_readings.filter(F.col("ts_leitura").isNotNull())
             .withColumn("dia", F.to_date(F.col("ts_leitura")))
             .groupBy("alimentador_id", "dia").agg(F.count_distinct("cliente_id").alias("n"),
                                                  F.count(F.lit(1)).alias("rows")))
    j = approx.join(exact, ["alimentador_id", "dia"], "full").collect()
    assert j
    for r in j:
        assert r.rows == r.leituras
        if r.n < 100:
            assert r.clientes_aprox == r.n
        else:
            assert abs(r.clientes_aprox - r.n) <= 0.05 * r.n
