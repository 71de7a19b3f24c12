"""Values that hold from a date until a later row of their key replaces them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_force(rows: DataFrame, table: DataFrame, key: Column, on: Column, table_key: str,
             values: dict[str, str], since: str = "valida_de", correction: str = "id") -> DataFrame:
    """``rows`` with the values that ``table`` holds for ``key`` on the date ``on``, or nulls.

    ``values`` maps columns of ``table`` to their names in the result.  A table row holds from its
    ``since`` date until the next one of its key; of rows that share key and date, the largest
    ``correction`` counts.  Periods of a key don't overlap, so no row is doubled.
    """
    latest = table.groupBy(F.col(table_key).alias("_key"), F.col(since).alias("_since")).agg(
        F.max_by(F.struct(*[F.col(c).alias(name) for c, name in values.items()]), correction).alias("_held"))
    following = F.lead("_since").over(Window.partitionBy("_key").orderBy("_since"))
    periods = latest.where(F.col("_since").isNotNull()).withColumn("_until", following)
    keyed = rows.withColumns({"_for": key, "_on": on})
    holds = (F.col("_for") == F.col("_key")) & (F.col("_on") >= F.col("_since")) & (
        F.col("_until").isNull() | (F.col("_on") < F.col("_until")))
    return keyed.join(periods, holds, "left").select(*rows.columns, "_held.*")
