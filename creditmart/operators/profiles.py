"""Current-state and point-in-time views of customers, loans and clickstream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.operators.temporal import best_per_key
from creditmart.schemas import CLICK_FEATURES
from creditmart.sources.calendar import to_date

PROFILE_COLUMNS = ["Customer_ID", "attributes_date", "Age", "Occupation", "financials_date",
                   "Annual_Income", "Outstanding_Debt", "Credit_History_Age_Months"]
LOAN_STATUS_COLUMNS = ["loan_id", "snapshot_date", "mob", "balance", "overdue_amt", "dpd"]


def latest_attributes(attributes: DataFrame) -> DataFrame:
    """Each customer's newest attributes row (ties: greatest Age, then
    Occupation, NULL lowest)."""
    best = best_per_key(attributes.where(F.col("Customer_ID").isNotNull()), ["Customer_ID"],
                        ["snapshot_date", "Age", "Occupation"])
    return best.withColumnRenamed("snapshot_date", "attributes_date")


def latest_financials(financials: DataFrame) -> DataFrame:
    """Each customer's newest financials row (ties: greatest income, then
    debt, then history length, NULL lowest)."""
    best = best_per_key(financials.where(F.col("Customer_ID").isNotNull()), ["Customer_ID"],
                        ["snapshot_date", "Annual_Income", "Outstanding_Debt",
                         "Credit_History_Age_Months"])
    return best.withColumnRenamed("snapshot_date", "financials_date")


def customer_profile_asof(attributes: DataFrame, financials: DataFrame,
                          as_of: str | dt.date) -> DataFrame:
    """Latest attributes and financials dated on or before ``as_of`` per
    customer; rows dated later never matter."""
    t = F.lit(to_date(as_of))
    a = latest_attributes(attributes.where(F.col("snapshot_date") <= t))
    f = latest_financials(financials.where(F.col("snapshot_date") <= t))
    return a.join(f, "Customer_ID", "full").select(*PROFILE_COLUMNS)


def merge_profiles(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge a profile update into the current profile table: per customer
    and per source, the newer dated part wins (ties by the same value rule),
    so merging is order-independent and merging the same month twice
    changes nothing. Customers are never deleted."""
    both = current.select(*PROFILE_COLUMNS).unionByName(update.select(*PROFILE_COLUMNS))
    merged = (both.groupBy("Customer_ID")
              .agg(F.max(F.struct("attributes_date", "Age", "Occupation")).alias("_a"),
                   F.max(F.struct("financials_date", "Annual_Income", "Outstanding_Debt",
                                  "Credit_History_Age_Months")).alias("_f")))
    return merged.select(
        "Customer_ID", "_a.attributes_date", "_a.Age", "_a.Occupation", "_f.financials_date",
        "_f.Annual_Income", "_f.Outstanding_Debt", "_f.Credit_History_Age_Months")


def loan_status(loan_months: DataFrame) -> DataFrame:
    """Each loan's latest resolved month: balance, arrears, dpd and mob."""
    best = best_per_key(loan_months, ["loan_id"],
                        ["snapshot_date", "mob", "balance", "overdue_amt", "dpd"])
    return best.select(*LOAN_STATUS_COLUMNS)


def merge_loan_status(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge loan months into the current loan table: a loan's row is replaced
    only by a later month, so the merge order never matters."""
    both = current.select(*LOAN_STATUS_COLUMNS).unionByName(update.select(*LOAN_STATUS_COLUMNS))
    return loan_status(both)


def latest_clickstream(silver_clickstream: DataFrame) -> DataFrame:
    """Each customer's newest clickstream row over the whole history; among
    rows of that date the greatest by fe_1, fe_2, ... (NULL lowest)."""
    return best_per_key(silver_clickstream.where(F.col("Customer_ID").isNotNull()),
                        ["Customer_ID"], ["snapshot_date", *CLICK_FEATURES])


def profile_intervals(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Monthly customer snapshots as a history table: one row for each span of months
    over which a customer's latest attributes and financials stayed the same.

    ``valid_to`` is the first month in which the row no longer holds, NULL for the
    current one. A customer has one row per month in the windows, however many
    snapshots repeat it.
    """
    key = ["Customer_ID", "snapshot_date"]
    parts = {"attributes": ["Age", "Occupation"],
             "financials": ["Annual_Income", "Outstanding_Debt", "Credit_History_Age_Months"]}
    sources = [table.select(*key, F.struct(*parts[name]).alias(name))
               for name, table in (("attributes", attributes), ("financials", financials))]
    monthly = sources[0].unionByName(sources[1], allowMissingColumns=True).dropna(subset=key).groupBy(
        *key).agg(*[F.max(name).alias(name) for name in parts])
    in_order = Window.partitionBy("Customer_ID").orderBy("snapshot_date")
    profile = F.struct(*[F.last(name, ignorenulls=True).over(in_order)[c].alias(c)
                         for name, columns in parts.items() for c in columns])
    changed = (monthly.select(*key, profile.alias("profile"))
               .withColumn("before", F.lag("profile").over(in_order))
               .where(~F.col("profile").eqNullSafe(F.col("before"))))
    return changed.select("Customer_ID", F.col("snapshot_date").alias("valid_from"),
                          F.lead("snapshot_date").over(in_order).alias("valid_to"), "profile.*")
