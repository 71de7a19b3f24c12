"""Time parsing and UTC calendar parts.

Message times are ISO-8601 text with a UTC offset.  Calendar parts are derived
from epoch seconds, so they are UTC whatever time zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with Z or an offset in hours, with or without minutes; seconds and up to nine
# digits of their fraction are optional.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]][XXX][XX][X]"
HAS_OFFSET = r"T.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

SECONDS_PER_DAY = 86400


def parse_iso_utc(text: Column) -> Column:
    """Timestamp of an ISO-8601 string with offset; null for empty or other text."""
    return F.when(text.rlike(HAS_OFFSET), F.try_to_timestamp(text, F.lit(ISO_WITH_OFFSET)))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, fractions dropped."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of a time in a time zone, whatever zone the session runs in."""
    return utc_date(F.from_utc_timestamp(ts, zone))


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_weekday(ts: Column) -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(utc_date(ts))


def day_period(hour: Column) -> Column:
    """MADRUGADA 0-5, MANHA 6-11, TARDE 12-17, NOITE otherwise (null included)."""
    return (F.when(hour.between(0, 5), "MADRUGADA")
            .when(hour.between(6, 11), "MANHA")
            .when(hour.between(12, 17), "TARDE")
            .otherwise("NOITE"))
