"""Month calendars as Spark DataFrames and as plain date lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def month_list(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First-of-month dates from the month of ``start`` through ``end``
    inclusive; empty when that first month is after ``end``."""
    s, e = to_date(start), to_date(end)
    cur = dt.date(s.year, s.month, 1)
    out = []
    while cur <= e:
        out.append(cur)
        cur = dt.date(cur.year + cur.month // 12, cur.month % 12 + 1, 1)
    return out


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
                name: str = "snapshot_date") -> DataFrame:
    """One row per first-of-month date in the range, as a DataFrame."""
    s, e = to_date(start), to_date(end)
    first = dt.date(s.year, s.month, 1)
    if first > e:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(e), F.expr("interval 1 month"))).alias(name))


def in_calendar(c: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """True for first-of-month dates inside ``[start, end]``."""
    s, e = to_date(start), to_date(end)
    first = dt.date(s.year, s.month, 1)
    return c.between(F.lit(first), F.lit(e)) & (F.dayofmonth(c) == 1)


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (first-of-month dates)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
