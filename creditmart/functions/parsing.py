"""Lenient text-to-type rules for dirty extracts.

Every rule is a ``Column -> Column`` expression built from Spark built-ins,
so it stays inside whole-stage code generation and gives the same answer
with ANSI mode on or off: bad input becomes NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Digit counts each supported date pattern allows: one or two digits for a
# day or month written d or M, exactly two for dd or MM, four for the year.
DATE_SHAPES = {
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}\z",
}


def parse_date(c: ColumnOrName, pattern: str) -> Column:
    """Parse text with a strict date pattern; NULL when it does not parse.

    ``d/M/yyyy`` reads ``1/3/2024`` and ``01/03/2024`` as 1 March 2024 and
    rejects impossible dates such as ``30/2/2024`` and over-long fields such
    as ``027/02/2024``.
    """
    c = _col(c)
    # A cast reads such text by the same rules, but several times faster.
    parsed = c.try_cast("date") if pattern == "yyyy-MM-dd" else F.try_to_date(c, pattern)
    shape = DATE_SHAPES.get(pattern)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def lenient_int(c: ColumnOrName) -> Column:
    """Read text as a 32-bit integer through a decimal number.

    ``3.0`` and ``3.7`` give 3, ``-3.7`` gives -3 and ``1e2`` gives 100.
    Non-numbers, NaN and values outside the integer range give NULL.
    """
    return _col(c).try_cast("double").try_cast("int")


def lenient_float(c: ColumnOrName) -> Column:
    """Read text as a 32-bit float; ``NaN`` in any case is NaN, junk is NULL."""
    return _col(c).try_cast("float")


def strip_underscores(c: ColumnOrName) -> Column:
    """Remove every underscore, as in ``40_`` or ``__40__`` -> ``40``."""
    return F.regexp_replace(_col(c).cast("string"), "_", "")


def clean_numeric_text(c: ColumnOrName) -> Column:
    """Trim spaces; a value wrapped in double underscores is a placeholder and
    becomes NULL; otherwise every underscore is removed."""
    t = F.trim(_col(c))
    return F.when(~t.rlike(r"^__.*__$"), F.regexp_replace(t, "_", ""))


def null_outside_range(c: ColumnOrName, lo, hi) -> Column:
    """Keep values in ``[lo, hi]``; others become NULL."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def null_negatives(c: ColumnOrName) -> Column:
    """Negative values become NULL; zero, positives and NaN stay."""
    c = _col(c)
    return F.when(c >= 0, c)


def floor_at_zero(c: ColumnOrName) -> Column:
    """Negative values become 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("int")).otherwise(c)


def null_placeholder_pattern(c: ColumnOrName, pattern: str = r"^_+$") -> Column:
    """Trim spaces; a value matching the placeholder pattern becomes NULL."""
    t = F.trim(_col(c))
    return F.when(~t.rlike(pattern), t)


def null_placeholder_token(c: ColumnOrName, token: str) -> Column:
    """Trim spaces; exactly ``token`` (case-sensitive) becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(token))


def parse_duration_months(c: ColumnOrName) -> Column:
    """``22 Years and 3 Months`` -> 267. Both plural words must appear,
    so ``1 Year and 2 Months`` and ``5 Years`` give NULL."""
    c = _col(c)
    years = F.regexp_extract(c, r"(\d+)\s+Years", 1).try_cast("int")
    months = F.regexp_extract(c, r"(\d+)\s+Months", 1).try_cast("int")
    return F.try_add(F.try_multiply(years, F.lit(12)), months)


def zero_if_missing(c: ColumnOrName, data_type: str) -> Column:
    """NULL (and NaN for floating columns) becomes 0 of the column's type."""
    c = _col(c)
    if data_type in ("float", "double"):
        return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(data_type)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(data_type))


def is_missing(c: ColumnOrName, floating: bool) -> Column:
    """True when a value is NULL, or NaN for floating columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()
