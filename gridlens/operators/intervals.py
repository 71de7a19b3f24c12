"""Merge time intervals that overlap or touch."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merged(rows: DataFrame, keys: Sequence[str], start: str, end: str, totals: dict[str, Column]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col(start) <= reached, 0).otherwise(1)
    grouped = rows.withColumn("_opens", opens).withColumn("_episode", F.sum("_opens").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy(*keys, "_episode").agg(
        F.min(start).alias(start), F.max(end).alias(end),
        *[total.alias(name) for name, total in totals.items()]).drop("_episode")


def merge_intervals(rows: DataFrame, key: str, start: str, end: str, bucket: Column,
                    totals: dict[str, Column]) -> DataFrame:
    """One row per stretch of time that intervals of a key cover without a gap.

    ``totals`` are aggregates over columns of their own names that may be taken in two steps, such
    as sums and maxima.  Intervals are merged within each ``bucket`` of the key first, so that a
    busy key is spread over tasks; what is left, a few stretches per bucket, is merged per key.
    """
    partly = _merged(rows.withColumn("_bucket", bucket), [key, "_bucket"], start, end, totals)
    return _merged(partly.drop("_bucket"), [key], start, end, totals)
