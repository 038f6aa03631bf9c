"""Loan servicing: which payment settled which instalment, loans that fall late
again, and running loans whose ledger stops.

Windows run over one loan, whose months have one row each. Windows over the same
loan share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE = 30  # days past due from which a loan counts as late


def cents(name: str) -> Column:
    """An amount in whole cents, halves away from zero; 0 if negative or no number."""
    return F.greatest(F.coalesce(F.round(F.col(name).cast("double") * 100).try_cast("bigint"),
                                 F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))


def allocate_payments(loan_months: DataFrame) -> DataFrame:
    """Each payment assigned to the oldest unpaid instalments of its loan.

    Instalments and payments are laid end to end, each in order of their months, so
    that both cover stretches of the same line of cents. The ends of all stretches,
    in order, cut that line into parts; each part belongs to the instalment and to the
    payment that end next. Parts beyond the last instalment or payment have no partner
    and are left out.
    """
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    months = loan_months.select("loan_id", "snapshot_date", cents("due_amt").alias("due"),
                                cents("paid_amt").alias("paid"))
    running = months.select("loan_id", "snapshot_date", "due", "paid",
                            F.sum("due").over(by_month).alias("due_end"),
                            F.sum("paid").over(by_month).alias("paid_end"))

    def stretch(amount: str, kind: str) -> Column:
        own = F.when(F.col(amount) > 0, F.struct(F.col("snapshot_date").alias("month"),
                                                 F.col(f"{amount}_end").alias("end")))
        return F.struct(F.col(f"{amount}_end").alias("end"), *[
            (own if name == kind else F.lit(None).cast("struct<month:date,end:bigint>")).alias(name)
            for name in ("instalment", "payment")])

    ends = running.select("loan_id", F.inline(F.array(
        stretch("due", "instalment"), stretch("paid", "payment")))).where(
        "instalment IS NOT NULL OR payment IS NOT NULL")
    back = Window.partitionBy("loan_id").orderBy(F.desc("end"))
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ends.select(
        "loan_id", "end", F.last("instalment", ignorenulls=True).over(so_far).alias("instalment"),
        F.last("payment", ignorenulls=True).over(so_far).alias("payment"),
        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("allocated_cents"))
    return parts.where("allocated_cents > 0 AND instalment IS NOT NULL AND payment IS NOT NULL").select(
        "loan_id", F.col("instalment.month").alias("instalment_month"),
        F.col("payment.month").alias("payment_month"), "allocated_cents",
        (F.col("instalment.end") - F.col("end")).alias("open_cents"))


def repeat_delinquencies(loan_months: DataFrame, within: int = 12) -> DataFrame:
    """Late spells that start at most ``within`` months after the start of the loan's
    previous one.

    A spell lasts from the first late month to the next month without any arrears. Of
    the months that are either, only those that differ from the one before matter: they
    alternate between the start of a spell and its cure.
    """
    late = F.col("dpd") >= LATE
    in_order = Window.partitionBy("loan_id").orderBy("snapshot_date")
    turns = (loan_months.where(late | (F.col("dpd") == 0))
             .select("loan_id", "snapshot_date", "Customer_ID", late.alias("late"))
             .withColumn("before", F.lag("late").over(in_order))
             .where("before IS NULL OR before <> late"))
    return (turns.select(
        "loan_id", F.col("snapshot_date").alias("late_again_month"),
        F.lag("snapshot_date", 2).over(in_order).alias("first_late_month"),
        F.lag("snapshot_date").over(in_order).alias("cured_month"), "Customer_ID", "late")
        .where(F.col("late") & (F.col("late_again_month") <= F.add_months("first_late_month", within)))
        .drop("late"))


def missed_months(loan_months: DataFrame) -> DataFrame:
    """For each loan, ``last_month`` and one row for every month after which it should
    have gone on but has no row, or one row with a NULL ``missed_month``."""
    in_order = Window.partitionBy("loan_id").orderBy("snapshot_date")
    following = F.add_months("snapshot_date", 1)
    stops = (F.col("balance") > 0) & (F.col("mob") < F.col("tenure")) & ~F.lead(
        "snapshot_date").over(in_order).eqNullSafe(following)
    found = F.struct(following.alias("missed_month"), "Customer_ID", "balance")
    return (loan_months.select("loan_id", "snapshot_date", F.when(stops, found).alias("missed"))
            .groupBy("loan_id").agg(F.max("snapshot_date").alias("last_month"),
                                    F.collect_list("missed").alias("missed"))
            .select("loan_id", "last_month", F.inline_outer("missed")))
