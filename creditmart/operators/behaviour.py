"""How loans and customers behave over time: repayment so far, default ahead,
activity before an application, and ledger rows that don't follow from the last.

Windows run over one loan or one customer, in which each month has one row, so
none holds more rows than the calendar has months. What a customer with very
many loans did is summed per month before it meets that customer's applications.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.measures import dpd_bucket
from creditmart.operators.temporal import attach
from creditmart.schemas import CLICK_FEATURES
from creditmart.sources.calendar import to_date

DEFAULTED = 90  # days past due from which a loan counts as defaulted
AHEAD = 6  # months in which a default is looked for


def month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def _months(key: str, first: int, last: int):
    """The months from ``first`` to ``last``, counted from a row's own."""
    return Window.partitionBy(key).orderBy(month_number("snapshot_date")).rangeBetween(first, last)


def _ratio(above: Column, below: Column) -> Column:
    return F.try_divide(above.cast("double"), below.cast("double"))


def early_warning_rows(loan_months: DataFrame, last: str | dt.date) -> DataFrame:
    """Every month up to ``last`` of a running loan that hasn't defaulted, with its
    repayment so far and whether it defaults in the six months after."""
    def over(value: Column, first: int, until: int) -> Column:
        return value.over(_months("loan_id", first, until))

    ahead = over(F.max(F.col("dpd") >= DEFAULTED), 1, AHEAD)
    return loan_months.select(
        "loan_id", "snapshot_date", "Customer_ID", "mob", "dpd",
        _ratio(F.col("balance"), F.col("loan_amt")).alias("balance_ratio"),
        _ratio(over(F.sum("paid_amt"), -2, 0), over(F.sum("due_amt"), -2, 0)).alias("paid_ratio_3m"),
        over(F.count_if(F.col("overdue_amt") > 0), -5, 0).cast("int").alias("arrears_months_6m"),
        over(F.max("dpd"), Window.unboundedPreceding, -1).alias("worst_dpd_before"),
        F.coalesce(ahead, F.lit(False)).cast("int").alias("label"),
    ).where((F.col("mob") > 0) & (F.col("dpd").isNull() | (F.col("dpd") < DEFAULTED))
            & (F.col("snapshot_date") <= F.lit(to_date(last))))


def provisions(loan_months: DataFrame, month: str | dt.date) -> DataFrame:
    """The balance expected to default of each loan on the book in ``month``: its
    balance times the share of earlier loan months in the same days-past-due
    bucket that defaulted within six months."""
    month = F.lit(to_date(month))
    known = loan_months.where(F.col("snapshot_date") <= month).select(
        "loan_id", "snapshot_date", "balance", "dpd", dpd_bucket("dpd").alias("bucket"))
    seen = known.withColumn("defaulted", F.coalesce(F.max(F.col("dpd") >= DEFAULTED).over(
        _months("loan_id", 0, AHEAD)), F.lit(False)))
    rates = (seen.where(F.col("snapshot_date") <= F.add_months(month, -AHEAD))
             .groupBy("bucket").agg(F.avg(F.col("defaulted").cast("int")).alias("default_rate")))
    # One row for each of six buckets.
    return (known.where(F.col("snapshot_date") == month).join(F.broadcast(rates), "bucket", "left")
            .select("loan_id", "bucket", "balance", "default_rate",
                    (F.col("balance").cast("double") * F.col("default_rate")).alias("expected_loss")))


def unexplained_changes(loan_months: DataFrame, tolerance: int = 2) -> DataFrame:
    """Loan months whose arrears or balance differ from what the month before and
    the payment give, by more than ``tolerance`` cents. Gaps are in cents."""
    def cents(name: str) -> Column:
        return F.round(F.col(name).cast("double") * 100)

    follows = Window.partitionBy("loan_id").orderBy("snapshot_date")

    def before(column: Column) -> Column:
        return F.lag(column).over(follows)

    return loan_months.select(
        "loan_id", "snapshot_date", before(F.col("snapshot_date")).alias("_last"),
        (cents("overdue_amt") - (before(cents("overdue_amt")) + cents("due_amt") - cents("paid_amt")))
        .alias("overdue_gap"),
        (cents("balance") - (before(cents("balance")) - cents("paid_amt"))).alias("balance_gap"),
    ).where((F.add_months("_last", 1) == F.col("snapshot_date"))
            & (F.greatest(F.abs("overdue_gap"), F.abs("balance_gap")) > tolerance)).drop("_last")


def activity_before(apps: DataFrame, clickstream: DataFrame, months: int = 6) -> DataFrame:
    """Each application with its customer's clickstream of the ``months`` up to it:
    active months, and mean and movement of each measure (NULL and NaN left out).

    Of several rows for a month, the greatest counts, whole.
    """
    key = ["Customer_ID", "snapshot_date"]
    rows = clickstream.dropna(subset=["Customer_ID"]).select(*key, F.struct(*CLICK_FEATURES).alias("hit"))
    wanted = apps.dropna(subset=["Customer_ID"]).select(*key, F.lit(True).alias("wanted"))
    each = rows.unionByName(wanted, allowMissingColumns=True).groupBy(*key).agg(
        F.max("hit").alias("hit"), F.max("wanted").alias("wanted"))
    for c in CLICK_FEATURES:
        value = F.col(f"hit.{c}")
        each = each.withColumn(c, F.when(~F.isnan(value), value).cast("double"))
    span = _months("Customer_ID", 1 - months, 0)
    found = each.select(
        *key, "wanted", F.count("hit").over(span).alias("months_active"),
        *[F.avg(c).over(span).alias(f"{c}_mean") for c in CLICK_FEATURES],
        *[(F.last(c, ignorenulls=True).over(span) - F.first(c, ignorenulls=True).over(span))
          .alias(f"{c}_change") for c in CLICK_FEATURES]).where("wanted").drop("wanted")
    return attach(apps.select("loan_id", "snapshot_date", "Customer_ID"), found, key).withColumn(
        "months_active", F.coalesce("months_active", F.lit(0)).cast("int"))


def _two_first(rows: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """Two rows of each key: if one is of a customer's own loan, the other isn't."""
    return rows.withColumn("_place", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order))).where("_place <= 2").drop("_place")


def _two_greatest(found: Column) -> Column:
    """Of (value, loan_id) structs, the greatest and the greatest of another loan."""
    best = F.array_max(found)
    return F.array(best, F.array_max(F.filter(found, lambda x: x.loan_id != best.loan_id)))


def repayment_history(applications: DataFrame, loan_months: DataFrame) -> DataFrame:
    """Each application with how its customer's other loans were repaid until then.

    Everything is summed over all of a customer's loans, per month; the loan
    applied for is then taken out again. Of values that can't be subtracted
    (worst days past due, first month), those of two different loans are kept.
    """
    key = ["Customer_ID", "snapshot_date"]
    rows = loan_months.dropna(subset=["Customer_ID"]).select(
        *key, "loan_id", "dpd", F.col("balance").cast("double").alias("balance"))
    late = F.count_if(F.col("dpd") >= 30)
    totals = rows.groupBy(*key).agg(F.count("*").alias("active"), F.sum("balance").alias("balance"),
                                    late.alias("late"))
    starts = rows.groupBy("Customer_ID", "loan_id").agg(F.min("snapshot_date").alias("snapshot_date"))
    begun = starts.groupBy(*key).agg(F.count("*").alias("loans"))
    # Dates count backwards from the start of 1970, so that the earliest is the greatest.
    first = _two_first(starts, ["Customer_ID"], F.col("snapshot_date"), F.col("loan_id")).select(
        *key, F.struct((-F.unix_date("snapshot_date")).alias("value"), "loan_id").alias("first"))
    worst = _two_first(rows.where("dpd IS NOT NULL"), key, F.desc("dpd"), F.col("loan_id")).select(
        *key, F.struct(F.col("dpd").alias("value"), "loan_id").alias("worst"))
    events = applications.dropna(subset=["Customer_ID"]).select(*key, F.lit(True).alias("wanted"))
    for part in (totals, begun, first, worst):
        events = events.unionByName(part, allowMissingColumns=True)
    sums, lists = ["active", "balance", "late", "loans"], ["first", "worst"]
    monthly = events.groupBy(*key).agg(
        F.max("wanted").alias("wanted"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums],
        *[F.collect_list(c).alias(c) for c in lists])
    so_far = _months("Customer_ID", Window.unboundedPreceding, 0)
    known = monthly.select(
        *key, "wanted", "active", "balance", *[F.sum(c).over(so_far).alias(c) for c in ("late", "loans")],
        *[F.flatten(F.collect_list(c).over(so_far)).alias(c) for c in lists]).where("wanted").select(
        *key, *sums, *[_two_greatest(F.col(c)).alias(c) for c in lists])

    own = rows.withColumnRenamed("snapshot_date", "_month")
    now = F.col("_month") == F.col("snapshot_date")
    apps = applications.select("loan_id", *key).join(own, ["loan_id", "Customer_ID"], "left").groupBy(
        "loan_id", *key).agg(
        F.count_if(now).alias("own_active"),
        F.coalesce(F.sum(F.when(now, F.col("balance"))), F.lit(0.0)).alias("own_balance"),
        F.count_if((F.col("dpd") >= 30) & (F.col("_month") <= F.col("snapshot_date"))).alias("own_late"),
        F.max((F.col("_month") <= F.col("snapshot_date")).cast("int")).alias("own_loans"))

    def others(name: str) -> Column:
        return F.coalesce(F.col(name) - F.coalesce(f"own_{name}", F.lit(0)), F.lit(0))

    def greatest(name: str) -> Column:
        return F.array_max(F.filter(name, lambda x: x.loan_id != F.col("loan_id")))["value"]

    return attach(apps, known, key).select(
        "loan_id", "snapshot_date", "Customer_ID", others("loans").cast("bigint").alias("other_loans"),
        others("active").cast("bigint").alias("active_loans"), others("balance").alias("active_balance"),
        greatest("worst").alias("max_dpd"), others("late").cast("bigint").alias("months_30dpd"),
        F.date_from_unix_date(-greatest("first")).alias("first_loan_month"))
