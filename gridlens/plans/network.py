"""The network dimension: size of the network and equipment by feeder."""

from __future__ import annotations

from typing import Iterable, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.timeparts import parse_iso_utc
from gridlens.operators.places import nearest


def network_summary(substations: DataFrame, feeders: DataFrame, equipment: DataFrame) -> DataFrame:
    """One row: substations, feeders, equipment, customers served and the regions covered."""
    def part(df, kind, customers, region):
        return df.select(F.lit(kind).alias("_kind"), customers.cast("long").alias("_cust"),
                         region.alias("_region"))

    rows = (part(substations, "s", F.lit(None), F.col("se_regional"))
            .unionByName(part(feeders, "f", F.col("num_clientes"), F.lit(None).cast("string")))
            .unionByName(part(equipment, "e", F.lit(None), F.lit(None).cast("string"))))
    kind = F.col("_kind")
    return rows.agg(
        F.count(F.when(kind == "s", 1)).alias("subestacoes"),
        F.count(F.when(kind == "f", 1)).alias("alimentadores"),
        F.count(F.when(kind == "e", 1)).alias("equipamentos"),
        F.sum(F.when(kind == "f", F.col("_cust"))).alias("total_clientes"),
        F.sort_array(F.collect_set(F.when(kind == "s", F.col("_region")))).alias("regionais"))


def feeder_equipment(substations: DataFrame, feeders: DataFrame, equipment: DataFrame,
                     substation_ids: Optional[Iterable[str]] = None) -> DataFrame:
    """Feeders of the chosen substations (all by default) with their equipment.

    A feeder without equipment gives one row with null equipment columns.
    Many chosen substations go through a semi join rather than a literal list.
    """
    if substation_ids is None:
        chosen = substations.select(F.col("se_id").alias("_sid"))
    else:
        ids = sorted(set(substation_ids))
        chosen = feeders.sparkSession.createDataFrame([(i,) for i in ids], "_sid string")
    f = feeders.join(chosen, feeders["subestacao_id"] == chosen["_sid"], "left_semi")
    e = equipment.select(F.col("id").alias("equipamento_id"), F.col("alimentador_id").alias("_fid"),
                         "tipo", "fabricante", "ano_fabricacao")
    j = f.join(e, f["id"] == e["_fid"], "left")
    return j.select("subestacao_id", F.col("id").alias("alimentador_id"), "tipo_area",
                    "equipamento_id", "tipo", "fabricante", "ano_fabricacao")


def nearest_equipment(latest_readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """The equipment nearest to each meter's latest place, whatever its feeder, and whether both are on the same one.

    Meters that never sent a valid place are left out.
    """
    ts = parse_iso_utc(F.col("timestamp_leitura"))
    valid = F.col("medidor_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    last = F.max_by(F.struct("latitude", "longitude", "alimentador_id"), F.struct(ts.alias("ts"), "leitura_id"))
    meters = latest_readings.where(valid).groupBy("medidor_id").agg(last.alias("_m")).select(
        "medidor_id", "_m.latitude", "_m.longitude", F.col("_m.alimentador_id").alias("alimentador_medidor"))
    units = equipment.select(F.col("id").alias("equipamento_id"), "tipo", F.col("alimentador_id").alias("alimentador_equipamento"), "latitude", "longitude")
    return nearest(meters, units, "medidor_id", "equipamento_id", ["tipo", "alimentador_equipamento"]).select(
        "medidor_id", "equipamento_id", "tipo", "distancia_km", "alimentador_medidor", "alimentador_equipamento",
        F.when(F.col("alimentador_medidor").isNotNull(), F.col("alimentador_medidor").eqNullSafe(F.col("alimentador_equipamento"))).alias("mesmo_alimentador"))
