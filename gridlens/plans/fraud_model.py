"""Learn which meters the head-end flags as possible fraud, and score every meter.

Readings are aggregated to one feature row per meter (shares of the other
head-end flags, mean energy, demand, voltage and power factor, consumption
relative to the meter type), which is a distributed group-by; a logistic
regression is then fitted on a deterministic 70 % of meters and scored on all
of them.  The split is stratified by label: within each class, meters whose
id hash falls below the class's 70th percentile train, the rest are held out,
so even a rare label reaches the held-out 30 %, which gives the area under
the ROC curve.  Fraud scores derived from the label's own flag are not
used as features.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numeric import count_true

log = logging.getLogger("gridlens")

FEATURES = ["share_anomalia", "share_tensao_critica", "share_estimada", "share_delta_negativo",
            "kwh_medio", "kwh_reativo_medio", "demanda_media", "tensao_relativa", "fp_medio",
            "delta_medio", "anomalia_media", "kwh_relativo_tipo", "leituras"]


def _share(cond):
    return count_true(cond) / F.count(F.lit(1))


def meter_features(curated_readings: DataFrame) -> DataFrame:
    """One row per non-null meter: the label and the features."""
    r = curated_readings.filter(F.col("medidor_id").isNotNull())
    per_meter = r.groupBy("medidor_id").agg(
        F.max(F.coalesce(F.col("is_possivel_fraude"), F.lit(False))).alias("rotulo"),
        F.min("tipo_medidor").alias("_tipo"),
        _share(F.col("is_anomalia_consumo")).alias("share_anomalia"),
        _share(F.col("is_tensao_critica")).alias("share_tensao_critica"),
        _share(F.col("is_leitura_estimada")).alias("share_estimada"),
        _share(F.col("is_delta_negativo")).alias("share_delta_negativo"),
        F.avg("kwh_ativo").alias("kwh_medio"),
        F.avg("kwh_reativo").alias("kwh_reativo_medio"),
        F.avg("kw_demanda").alias("demanda_media"),
        F.avg(F.col("tensao_v") / F.col("tensao_nominal_v")).alias("tensao_relativa"),
        F.avg("fator_potencia").alias("fp_medio"),
        F.avg("delta_kwh_ajustado").alias("delta_medio"),
        F.avg("score_anomalia").alias("anomalia_media"),
        F.count(F.lit(1)).cast("double").alias("leituras"))
    by_type = r.groupBy(F.col("tipo_medidor").alias("_tipo")).agg(F.avg("kwh_ativo").alias("_kwh_tipo"))
    out = per_meter.join(by_type, on="_tipo", how="left").withColumn(
        "kwh_relativo_tipo", F.try_divide(F.col("kwh_medio"), F.col("_kwh_tipo")))
    return out.fillna(0.0, subset=FEATURES).drop("_tipo", "_kwh_tipo")


@dataclass
class FraudFlagModel:
    scores: DataFrame
    held_out_auc: float


def stratified_split(df: DataFrame, label: str, key: str, train_share: float, seed: int) -> DataFrame:
    """Add ``_train``: within each label value, the ``train_share`` of rows lowest in a hash of ``key``.

    The per-class cut is an approximate quantile of the hash, computed with
    two small distributed jobs; nothing is sorted in one task.
    """
    span = 1 << 31
    hashed = df.withColumn("_h", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(span)).cast("double")
                           / float(span))
    cuts = {}
    for value in (True, False):
        q = hashed.filter(F.col(label) == value).approxQuantile("_h", [train_share], 0.0001)
        cuts[value] = q[0] if q else 1.0
    cut = F.when(F.col(label), F.lit(cuts[True])).otherwise(F.lit(cuts[False]))
    return hashed.withColumn("_train", F.col("_h") < cut).drop("_h")


def fit_fraud_flag_model(curated_readings: DataFrame, train_share: float = 0.7, seed: int = 17) -> FraudFlagModel:
    """Fit on ``train_share`` of meters (stratified by label), score all, report held-out AUC."""
    feats = stratified_split(meter_features(curated_readings), "rotulo", "medidor_id", train_share, seed)
    feats = feats.withColumn("label", F.col("rotulo").cast("double")).cache()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           probabilityCol="_prob"),
    ])
    model = pipeline.fit(feats.filter(F.col("_train")))
    scored = model.transform(feats).withColumn("probabilidade", vector_to_array(F.col("_prob"))[1])
    held_out = scored.filter(~F.col("_train"))
    auc = float("nan")
    if held_out.select(F.countDistinct("label")).first()[0] == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade", labelCol="label",
                                            metricName="areaUnderROC").evaluate(held_out)
    log.info("fraud flag model: held-out area under ROC %.4f", auc)
    # The fitted model is fixed, so the returned scores may recompute the features.
    feats.unpersist()
    return FraudFlagModel(scored.select("medidor_id", "rotulo", "probabilidade"), auc)
