"""How long equipment runs without failing, units that haven't failed yet included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions import rules as R

DAY_US = 86_400_000_000


def equipment_spells(events: DataFrame, equipment: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(tipo, faixa_idade, dias, falhou): the stretches of days that each unit ran, up to a failure or the end of the watch.

    ``events`` are deduplicated and carry ``ts_evento``; the watch runs from the first to the last of them.
    """
    watch = events.agg(F.min("ts_evento"), F.max("ts_evento")).first()
    first, last = (F.lit(t).cast("timestamp") for t in watch)
    failures = (events.where((F.col("tipo_evento") == rules.equipment_failure) & F.col("ts_evento").isNotNull() & F.col("equipamento_id").isNotNull())
                .select(F.col("equipamento_id").alias("unit"), F.col("ts_evento").alias("ate"), F.lit(True).alias("falhou")))
    units = equipment.select(F.col("id").alias("unit"), "tipo", R.age_band(F.lit(rules.as_of_year) - F.col("ano_fabricacao"), rules).alias("faixa_idade"))
    # Every unit's last spell ends with the watch; the sort puts it behind a failure at the same moment.
    ends = failures.unionByName(units.select("unit", last.alias("ate"), F.lit(False).alias("falhou")).where(last.isNotNull()))
    since = F.coalesce(F.lag("ate").over(Window.partitionBy("unit").orderBy("ate", F.desc("falhou"))), first)
    days = F.floor((F.unix_micros("ate") - F.unix_micros(since)) / DAY_US).cast("int")
    return ends.withColumn("dias", days).join(units, "unit").select("tipo", "faixa_idade", "dias", "falhou")


def survival_curves(spells: DataFrame) -> DataFrame:
    """Per type and age band, the share of spells that outlast each number of days with a failure (Kaplan and Meier's estimate).

    Unfinished spells count among those at risk for as long as they lasted.
    """
    group = ["tipo", "faixa_idade"]
    start = spells.select(*group).distinct().withColumns({"dias": F.lit(0), "spells": F.lit(0).cast("long"), "falhas": F.lit(0).cast("long")})
    by_day = (spells.groupBy(*group, "dias").agg(F.count(F.lit(1)).alias("spells"), F.count_if("falhou").alias("falhas"))
              .unionByName(start).groupBy(*group, "dias").agg(F.sum("spells").alias("spells"), F.sum("falhas").alias("falhas")))
    # One row per group and day.
    longest_first = Window.partitionBy(*group).orderBy(F.desc("dias"))
    at_risk = by_day.withColumn("em_risco", F.sum("spells").over(longest_first)).where((F.col("falhas") > 0) | (F.col("dias") == 0))
    outlast = F.product(1 - F.col("falhas") / F.col("em_risco")).over(Window.partitionBy(*group).orderBy("dias"))
    return at_risk.select(*group, "dias", "em_risco", "falhas", outlast.alias("sobrevivencia"))
