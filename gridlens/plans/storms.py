"""Weather outages that are near in time and place, grouped into storms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions.numeric import exact_sum
from gridlens.operators.components import connected_groups
from gridlens.operators.places import AXES, cube, cubes_around, distance_km, in_space, straight_km
from gridlens.plans.continuity import regulated_outages
from gridlens.sources.tables import Staged


def placed_outages(curated_events: DataFrame, equipment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Weather outages with a time, at the place of their equipment, or of their substation where that isn't known."""
    where = equipment.select(F.col("id").alias("_unit"), F.struct("latitude", "longitude").alias("_own"))
    outages = regulated_outages(curated_events, rules).where(F.col("is_evento_climatico") & F.col("ts_evento").isNotNull())
    joined = outages.join(where, outages["equipamento_id"] == where["_unit"], "left")
    place = F.coalesce("_own", F.struct(F.col("se_latitude").alias("latitude"), F.col("se_longitude").alias("longitude")))
    return joined.withColumn("_place", place).select(
        "evento_id", "ts_evento", "alimentador_id", "clientes_afetados", "duracao_interrupcao_min", "_place.latitude", "_place.longitude")


def storm_links(spots: DataFrame, hours: float, km: float) -> DataFrame:
    """Pairs (a, b) of cells that a link joins.

    ``spots`` has one row for each place and span of ``hours`` in which it had outages, with the first and last of them.
    The outages of a cell are all linked, as its cube is small enough. Two spots are linked if they are near enough and the
    last outage of the one is near enough in time to the first of the other.
    """
    reach = straight_km(km)
    far = spots.select(F.col("cell").alias("b"), F.struct("latitude", "longitude", "span", "first", "last").alias("q"), F.explode(cubes_around(reach)).alias("_near"),
                       F.explode(F.array(*[F.col("span") + i for i in (0, 1)])).alias("_span"))
    near = spots.select(F.col("cell").alias("a"), F.struct("latitude", "longitude", "span", "first", "last").alias("p"), cube(reach).alias("_near"), F.col("span").alias("_span"))
    p, q = F.col("p"), F.col("q")
    soon = (p["span"] == q["span"]) | (F.unix_micros(p["first"]) - F.unix_micros(q["last"]) <= int(hours * 3_600_000_000))
    close = distance_km(p["latitude"], p["longitude"], q["latitude"], q["longitude"]) <= km
    return near.join(far, ["_near", "_span"]).where((F.col("a") != F.col("b")) & soon & close).select("a", "b").distinct()


def weather_storms(outages: DataFrame, hours: float = 2, km: float = 50) -> DataFrame:
    """One row per storm: outages linked by at most ``hours`` and ``km`` between them, directly or through others.

    An outage without a place is a storm of its own.  Work is done on places and spans of time, of which a
    storm has few however many outages it causes.
    """
    span = F.floor(F.unix_micros("ts_evento") / F.lit(int(hours * 3_600_000_000)))
    in_cells = outages.withColumns(in_space(F.col("latitude"), F.col("longitude"))).withColumn("span", span)
    # The farthest corners of such a cube are within reach of each other.
    side = straight_km(km) / 3 ** 0.5
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    in_cells = Staged(in_cells.withColumn("cell", F.when(placed, F.struct(cube(side).alias("cube"), "span"))), "outages").table
    spots = (in_cells.where(placed).groupBy("cell", "span", "latitude", "longitude", *AXES)
             .agg(F.min("ts_evento").alias("first"), F.max("ts_evento").alias("last")))
    groups = connected_groups(storm_links(spots, hours, km))
    grouped = in_cells.join(groups, in_cells["cell"] == groups["node"], "left")
    alone = F.when(F.col("cell").isNull(), F.struct("evento_id", F.monotonically_increasing_id().alias("row")))
    storm = F.struct(F.coalesce("group", "cell").alias("cell"), alone.alias("alone"))
    total = lambda value: F.coalesce(value, F.lit(0))
    customers: Column = F.col("clientes_afetados")
    return grouped.groupBy(storm.alias("_storm")).agg(
        F.min("evento_id").alias("tempestade_id"), F.min("ts_evento").alias("inicio"), F.max("ts_evento").alias("fim"),
        F.count(F.lit(1)).alias("ocorrencias"), F.count_distinct("alimentador_id").alias("alimentadores"),
        total(F.sum(customers.cast("long"))).alias("clientes_afetados"),
        total(exact_sum(customers * F.col("duracao_interrupcao_min") / 60)).cast("double").alias("cliente_horas")).drop("_storm")
