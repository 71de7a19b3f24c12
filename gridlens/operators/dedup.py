"""Keep the latest delivery of each message id.

A grouped ``max_by`` instead of a ranking window: the aggregate combines rows
map-side before the shuffle, so an id delivered many times, or the group of all
null ids, reaches the reducer as one row per map task rather than all copies.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_COLUMN = "_key"


def keep_latest(df: DataFrame, key: str, order: Sequence[str], keep_key: bool = False) -> DataFrame:
    """One row per value of ``key`` (nulls form one group): the row greatest in ``order``.

    Rows equal in every ``order`` column must be interchangeable copies.  With
    ``keep_key`` the result also carries ``_key``, a struct of the id that
    joins null-safely and keeps the result's partitioning.
    """
    columns = df.columns
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    # Plain ids sort faster than structs.
    grouped = (df.groupBy((F.struct(F.col(key)) if keep_key else F.col(key)).alias(KEY_COLUMN))
               .agg(F.max_by(row, rank).alias("_row")))
    out = [F.col(f"_row.{c}").alias(c) for c in columns]
    if keep_key:
        out.append(F.col(KEY_COLUMN))
    return grouped.select(*out)
