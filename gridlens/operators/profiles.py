"""Single-pass profiles: value counts, null counts, smallest label sets, top-k."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, columns: Sequence[str], column_name: str = "coluna",
                 value_name: str = "valor", count_name: str = "contagem") -> DataFrame:
    """Frequency of every value of each column, in one scan.

    Values become text (booleans as true or false); null is a value of its own.
    Each row is unpivoted into one (column, value) pair per column and the pairs
    are counted with map-side combining.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(column_name), F.col(c).cast("string").alias(value_name))
        for c in columns]))
    return (df.select(pairs.alias("_p")).select("_p.*")
            .groupBy(column_name, value_name).agg(F.count(F.lit(1)).alias(count_name)))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(campo, nulos, rows): null count of each column and the row count, in one scan."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("campo"), F.col(c).cast("long").alias("nulos")) for c in columns]))
    return agg.select(stacked.alias("_p"), F.col("_rows").alias("rows")).select("_p.*", "rows")


def smallest(*cols: str) -> Column:
    """Aggregate: the smallest tuple of ``cols`` among a group's rows.

    Compared field by field, nulls first, strings by code point.
    """
    return F.min(F.struct(*[F.col(c) for c in cols]))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; the order should end on a unique key."""
    return df.orderBy(*order).limit(k)
