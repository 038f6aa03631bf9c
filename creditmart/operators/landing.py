"""Landing (bronze): keep raw text, type only the snapshot date, and account
for every row that is not landed.

A row lands when its snapshot date parses with the source's pattern, is the
first of a month and lies inside the source calendar (and inside the
requested range). Every other row gets exactly one reject reason, checked in
a fixed order, so landed plus rejected rows always equal the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.parsing import parse_date
from creditmart.schemas import Source
from creditmart.sources.calendar import to_date

# Reject reasons, in the order they are checked.
REJECT_REASONS = ("missing_date", "unparsable_date", "not_first_of_month", "outside_calendar")

PARSED = "_landed_date"
REASON = "reject_reason"


def reject_reason(raw_date: Column, parsed: Column, first: dt.date, last: dt.date) -> Column:
    """The first landing rule a row breaks, or NULL when it lands."""
    return (F.when(raw_date.isNull(), F.lit("missing_date"))
            .when(parsed.isNull(), F.lit("unparsable_date"))
            .when(F.dayofmonth(parsed) != 1, F.lit("not_first_of_month"))
            .when(~parsed.between(F.lit(first), F.lit(last)), F.lit("outside_calendar")))


def tag_landing(raw: DataFrame, source: Source) -> DataFrame:
    """Add the parsed snapshot date and the reject reason to raw text rows."""
    parsed = parse_date(F.col("snapshot_date"), source.date_pattern)
    first, last = to_date(source.first_month), to_date(source.last_month)
    return (raw.withColumn(PARSED, parsed)
            .withColumn(REASON, reject_reason(F.col("snapshot_date"), F.col(PARSED), first, last)))


def land(raw: DataFrame, source: Source, first: str | dt.date | None = None,
         last: str | dt.date | None = None) -> DataFrame:
    """Landed rows of the requested months (default: the whole calendar).

    Values stay exactly as delivered; only ``snapshot_date`` becomes a date.
    Repeated rows are kept.
    """
    lo = max(to_date(first or source.first_month), to_date(source.first_month))
    hi = min(to_date(last or source.last_month), to_date(source.last_month))
    parsed = parse_date(F.col("snapshot_date"), source.date_pattern)
    kept = raw.withColumn(PARSED, parsed).where(
        F.col(PARSED).between(F.lit(lo), F.lit(hi)) & (F.dayofmonth(F.col(PARSED)) == 1))
    return kept.select(*[F.col(PARSED).alias(c) if c == "snapshot_date" else F.col(c)
                         for c in source.columns])


def rejected_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Rows that landing drops, unchanged, with their reject reason."""
    tagged = tag_landing(raw, source)
    return tagged.where(F.col(REASON).isNotNull()).select(*source.columns, REASON)
