"""Delinquency measures, labels and derived features as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.functions.parsing import ColumnOrName, _col


def installments_missed(overdue: ColumnOrName, due: ColumnOrName) -> Column:
    """Overdue amount over the instalment due, rounded up, computed in double
    from the 32-bit values (so 0.3 over 0.1 gives 4).

    0 when nothing is due or either amount is NULL or NaN. A negative
    overdue amount (the loan is in credit) gives zero or a negative count.
    """
    o = _col(overdue).cast("double")
    d = _col(due).cast("double")
    defined = (d != 0) & ~F.isnan(o) & ~F.isnan(d)
    return F.coalesce(F.ceil(F.when(defined, o / d)).try_cast("int"), F.lit(0))


def first_missed_date(snapshot: ColumnOrName, missed: ColumnOrName) -> Column:
    """The snapshot month moved back by the missed instalments; NULL unless
    at least one instalment is missed."""
    m = _col(missed)
    return F.when(m > 0, F.add_months(_col(snapshot), -m))


def days_past_due(snapshot: ColumnOrName, first_missed: ColumnOrName,
                  overdue: ColumnOrName) -> Column:
    """Calendar days since the first missed instalment when anything is
    overdue, else 0. Overdue with no first missed date gives NULL."""
    return (F.when(_col(overdue) > 0, F.datediff(_col(snapshot), _col(first_missed)))
            .otherwise(F.lit(0)))


def default_label(dpd: ColumnOrName, threshold: int) -> Column:
    """1 if days past due reach the threshold, else 0; never NULL."""
    return F.when(_col(dpd) >= threshold, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator in double, stored as float; NULL unless the
    denominator is above 0."""
    den = _col(denominator).cast("double")
    return F.when(den > 0, _col(numerator).cast("double") / den).cast("float")


def positive_flag(c: ColumnOrName) -> Column:
    """1 when positive, 0 when not, NULL when unknown."""
    return (_col(c) > 0).cast("int")


def dpd_bucket(dpd: ColumnOrName) -> Column:
    """Days-past-due bucket: current, 1-29, 30-59, 60-89, 90+ or unknown."""
    d = _col(dpd)
    return (F.when(d.isNull(), "unknown")
            .when(d <= 0, "current")
            .when(d < 30, "1-29")
            .when(d < 60, "30-59")
            .when(d < 90, "60-89")
            .otherwise("90+"))
