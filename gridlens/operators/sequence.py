"""Ordered-sequence operators: previous row within a key, next matching row.

Both split every key into time buckets before they shuffle, so one heavy key
(a busy feeder, or all rows with a null id) is spread over many tasks instead
of being sorted by one.
"""

from __future__ import annotations

from typing import Callable, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.timeparts import epoch_seconds


def previous_in_sequence(df: DataFrame, key: str, order: Sequence[Column], bucket: Column,
                         values: Sequence[str], prefix: str = "prev_", stage: Optional[Callable] = None) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: that value on the previous row of the key.

    Rows of one ``key`` (nulls form one sequence) are ordered by ``order``; the
    first row's previous values are null.  ``bucket`` must be non-decreasing in
    that order (a day of the row's time, for instance).  Rows are sequenced
    within (key, bucket); the first row of a bucket takes the last row of the
    key's previous non-empty bucket, found over one row per bucket.  The sequenced
    rows are read twice for that; ``stage`` (for instance a persist) is applied to them.
    """
    seq = F.struct(F.col(key).alias("k"), bucket.alias("b"))
    w = Window.partitionBy("_seq").orderBy(*order)
    one = F.lit(1)
    ranked = df.withColumn("_seq", seq).withColumns({
        "_first": F.lag(one).over(w).isNull(), "_last": F.lead(one).over(w).isNull(),
        **{f"_lag_{v}": F.lag(v).over(w) for v in values}})
    if stage is not None:
        ranked = stage(ranked)

    last = F.struct(*[F.col(v) for v in values])
    w_bucket = Window.partitionBy(F.col("_seq.k")).orderBy(F.col("_seq.b"))
    carried = ranked.filter("_last").select("_seq", F.lag(last).over(w_bucket).alias("_carry"))

    out = ranked.join(carried, on="_seq", how="left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_first"), F.col(f"_carry.{v}"))
                             .otherwise(F.col(f"_lag_{v}")))
    return out.drop("_seq", "_first", "_last", "_carry", *[f"_lag_{v}" for v in values])


def next_match_inline(df: DataFrame, key: str, ts: str, row_id: str, is_left: Column, is_right: Column,
                      tolerance_s: int, buckets_per_tolerance: int = 1) -> DataFrame:
    """Forward as-of match within one frame, keeping every row.

    Rows where ``is_left`` holds get ``match_id`` and ``match_ts``, the earliest
    row of the same ``key`` where ``is_right`` holds, at or after them within
    ``tolerance_s`` whole seconds (ties on time to the smallest ``row_id``);
    other rows get nulls.  A right row may match many left rows.

    Time is cut into buckets of ``tolerance_s / buckets_per_tolerance`` seconds
    per key.  Each right row is also copied into the earlier buckets whose left
    rows it can serve, so one running minimum per (key, bucket) replaces a join
    of all pairs, and the copies are dropped after the scan.  Rows that can take
    no part (neither side, or a null key or time) are spread by a hash of their
    own instead, so they never pile up in one task or one window.
    """
    if tolerance_s % buckets_per_tolerance:
        raise ValueError("tolerance_s must be a multiple of buckets_per_tolerance")
    width = tolerance_s // buckets_per_tolerance
    usable = F.col(key).isNotNull() & F.col(ts).isNotNull()
    left = F.coalesce(is_left, F.lit(False)) & usable
    right = F.coalesce(is_right, F.lit(False)) & usable
    bucket = F.floor(epoch_seconds(F.col(ts)) / width)
    kind = F.when(right, F.lit(0)).when(left, F.lit(1)).otherwise(F.lit(2))
    parts = F.when(right, F.sequence(bucket - buckets_per_tolerance, bucket)).otherwise(F.array(bucket))
    staged = df.withColumns({"_kind": kind, "_own": bucket}).withColumn("_b", F.explode(parts))
    part = F.when(F.col("_kind") < 2, F.struct(F.col(key).cast("string").alias("k"), F.col("_b").alias("b"))) \
        .otherwise(F.struct(F.lit(None).cast("string").alias("k"),
                            F.xxhash64(F.col(row_id), F.col(key), F.col(ts)).alias("b")))
    staged = staged.withColumn("_part", part)
    candidate = F.when(F.col("_kind") == 0, F.struct(F.col(ts).alias("ts"),
                                                     F.col(row_id).cast("string").alias("id")))
    w = (Window.partitionBy("_part").orderBy(F.col(ts).desc(), F.col("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = staged.withColumn("_best", F.min(candidate).over(w))
    gap = epoch_seconds(F.col("_best.ts")) - epoch_seconds(F.col(ts))
    ok = (F.col("_kind") == 1) & F.col("_best").isNotNull() & (gap <= tolerance_s)
    # Keep each row once: right rows in their own bucket, the rest as they came.
    keep = (F.col("_kind") != 0) | (F.col("_b") == F.col("_own"))
    return scanned.filter(keep).withColumns({
        "match_id": F.when(ok, F.col("_best.id")),
        "match_ts": F.when(ok, F.col("_best.ts")),
    }).drop("_kind", "_own", "_b", "_part", "_best")
