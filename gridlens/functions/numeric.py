"""Rounding and order-independent aggregation helpers.

``round`` on a double rounds half up on its shortest decimal form, which is the
rounding every published figure uses.  Sums of measured values are taken as
decimals, so the result does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_DECIMAL = "decimal(30,8)"


def rnd(col: Column, digits: int) -> Column:
    """Half-up rounding to ``digits`` decimals."""
    return F.round(col, digits)


def exact_sum(col: Column) -> Column:
    """Sum of a double column as a double, exact where every value is a decimal of 22 digits
    and 8 decimals; a plain sum of doubles where one isn't.  Null if all null."""
    exact = col.try_cast(SUM_DECIMAL)
    fits = F.bool_and(F.coalesce(exact.cast("double") == col, F.lit(False)) | col.isNull())
    return F.when(fits, F.sum(exact).cast("double")).otherwise(F.sum(col))


def exact_mean(col: Column) -> Column:
    """Mean of non-null values from the exact sum; null if all null."""
    return exact_sum(col) / F.count(col)


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` is true; null and false count nothing."""
    return F.count(F.when(cond, F.lit(1)))


def safe_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100, null when whole is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100
