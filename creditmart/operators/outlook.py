"""What loans are heading for: time until default, and arrears in the coming months."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.functions.measures import dpd_bucket
from creditmart.operators.temporal import attach
from creditmart.sources.calendar import to_date
from creditmart.sources.files import materialize

BUCKETS = ("current", "1-29", "30-59", "60-89", "90+", "unknown")


def applicant_ages(applications: DataFrame, attributes: DataFrame) -> DataFrame:
    """The age of each loan's applicant: the greatest known in an application month."""
    key = ["Customer_ID", "snapshot_date"]
    ages = attributes.dropna(subset=["Customer_ID", "Age"]).groupBy(*key).agg(F.max("Age").alias("age"))
    return attach(applications.select("loan_id", *key), ages, key).groupBy("loan_id").agg(
        F.max("age").alias("age"))


def default_free_curves(loan_months: DataFrame, ages: DataFrame, dpd: int = 30) -> DataFrame:
    """Kaplan-Meier curves by the applicant's age in decades: the share of loans still
    free of default at each month on book.

    A loan leaves the book of its segment in the month of its first default, or in its
    last known month, which says nothing of what would have followed (censored).
    """
    defaulted = F.min(F.when(F.col("dpd") >= dpd, F.col("mob")))
    loans = loan_months.where("mob > 0").groupBy("loan_id").agg(
        defaulted.alias("defaulted"), F.max("mob").alias("last"))
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    # One row for each segment and month on book is left for the windows.
    steps = loans.join(ages, "loan_id", "left").groupBy(
        F.coalesce(decade, F.lit("unknown")).alias("segment"),
        F.coalesce("defaulted", "last").alias("mob")).agg(
        F.count("*").alias("left"), F.count("defaulted").alias("defaults"))
    later = Window.partitionBy("segment").orderBy(F.desc("mob"))
    earlier = Window.partitionBy("segment").orderBy("mob").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (steps.withColumn("at_risk", F.sum("left").over(later))
            .withColumn("survival", F.product(1 - F.col("defaults") / F.col("at_risk")).over(earlier))
            .select("segment", "mob", "at_risk", "defaults",
                    (F.col("left") - F.col("defaults")).alias("censored"), "survival"))


def bucket_flows(loan_months: DataFrame, until: dt.date) -> DataFrame:
    """Of the balance in each month on book and days-past-due bucket before ``until``,
    the share found in each bucket (``next_bucket``) a month later."""
    in_order = Window.partitionBy("loan_id").orderBy("snapshot_date")
    after = F.lead(F.struct("snapshot_date", "balance", dpd_bucket("dpd").alias("bucket"))).over(in_order)
    moves = (loan_months.where(F.col("snapshot_date") <= F.lit(until))
             .select("snapshot_date", "mob", dpd_bucket("dpd").alias("bucket"),
                     F.col("balance").cast("double").alias("balance"), after.alias("after"))
             .where(F.col("snapshot_date") < F.lit(until)))
    goes_on = F.col("after.snapshot_date") == F.add_months("snapshot_date", 1)
    total = moves.groupBy("mob", "bucket").agg(F.sum("balance").alias("balance"), *[
        F.sum(F.when(goes_on & (F.col("after.bucket") == name), F.col("after.balance").cast("double")))
        .alias(name) for name in BUCKETS])
    shares = F.array(*[F.struct(F.lit(name).alias("next_bucket"), F.coalesce(F.try_divide(
        F.col(f"`{name}`"), F.col("balance")), F.lit(0.0)).alias("share")) for name in BUCKETS])
    return total.select("mob", "bucket", F.inline(shares)).where("share <> 0")


def arrears_forecast(loan_months: DataFrame, month: str | dt.date, ahead: int = 12) -> DataFrame:
    """The balance of each days-past-due bucket in ``month`` and the ``ahead`` months
    after it, if loans go on moving as loans of the same age did before.

    Ledger rows after ``month`` aren't used. Every month ahead is one multiplication by
    the shares that move, on a table with one row for each month on book and bucket.
    """
    start = to_date(month)
    known = materialize(loan_months.where(F.col("snapshot_date") <= F.lit(start)).select(
        "loan_id", "snapshot_date", "mob", "dpd", "balance"), "forecast")
    flows = materialize(bucket_flows(known, start).coalesce(1), "flows")
    state = materialize(known.where(F.col("snapshot_date") == F.lit(start)).groupBy(
        "mob", dpd_bucket("dpd").alias("bucket")).agg(
        F.sum(F.col("balance").cast("double")).alias("balance")).coalesce(1), "balances")
    states = [state]
    for _ in range(ahead):
        moved = states[-1].join(flows, ["mob", "bucket"]).groupBy(
            (F.col("mob") + 1).alias("mob"), F.col("next_bucket").alias("bucket")).agg(
            F.sum(F.col("balance") * F.col("share")).alias("balance"))
        states.append(materialize(moved.coalesce(1), "balances"))
    balances = reduce(DataFrame.unionByName, [
        s.select(F.lit(i).alias("months_ahead"), "bucket", "balance") for i, s in enumerate(states)])
    spark = loan_months.sparkSession
    rows = spark.range(ahead + 1).select(
        F.col("id").cast("int").alias("months_ahead"), F.explode(F.array(*map(F.lit, BUCKETS))).alias("bucket"))
    return (rows.join(balances.groupBy("months_ahead", "bucket").agg(F.sum("balance").alias("balance")),
                      ["months_ahead", "bucket"], "left")
            .select("months_ahead", "bucket", F.add_months(F.lit(start), F.col("months_ahead"))
                    .alias("forecast_month"), F.coalesce("balance", F.lit(0.0)).alias("balance")))
