"""Loan-level operators over the typed ledger: labels, resolved loan months
and applications.

All grouping here uses aggregates with map-side partial aggregation
(``max`` of a struct picks a whole winning row), so a loan or customer with
many rows never has to be gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions.measures import default_label
from creditmart.schemas import (
    DEFAULT_DPD,
    DEFAULT_MOB,
    LABEL_STORE,
    SILVER_LOANS,
    label_definition_name,
)


def label_loans(silver_loans: DataFrame, dpd: int = DEFAULT_DPD,
                mob: int = DEFAULT_MOB) -> DataFrame:
    """One label per ledger row at the given month on book (repeats kept):
    1 when days past due reach ``dpd``, else 0 (NULL dpd gives 0)."""
    return (silver_loans.where(F.col("mob") == mob)
            .select("loan_id", "Customer_ID",
                    default_label("dpd", dpd).alias("label"),
                    F.lit(label_definition_name(dpd, mob)).alias("label_def"),
                    "snapshot_date")
            .select(*[F.col(f.name).cast(f.dataType) for f in LABEL_STORE.fields]))


def label_definitions(silver_loans: DataFrame,
                      definitions: Sequence[tuple[int, int]]) -> DataFrame:
    """Labels for several ``(dpd, mob)`` definitions in one scan.

    The definitions table is tiny (one row per definition) and broadcast; the
    ledger is read once and each row is labelled for every definition that
    looks at its month on book.
    """
    spark = silver_loans.sparkSession
    defs = spark.createDataFrame(
        [(int(d), int(m), label_definition_name(d, m)) for d, m in definitions],
        "def_dpd int, def_mob int, label_def string")
    mobs = sorted({int(m) for _, m in definitions})
    rows = silver_loans.where(F.col("mob").isin(mobs))
    joined = rows.join(F.broadcast(defs), rows["mob"] == defs["def_mob"])
    return joined.select(
        "loan_id", "Customer_ID",
        F.when(F.col("dpd") >= F.col("def_dpd"), 1).otherwise(0).cast("int").alias("label"),
        "label_def", "snapshot_date")


def resolve_loan_months(silver_loans: DataFrame) -> DataFrame:
    """Exactly one row per loan and month.

    Repeated and restated rows collapse to the one with the highest dpd,
    then overdue amount, paid amount, balance, Customer_ID, amount due, loan
    amount and month on book (NULL lowest).
    Rows still tied are identical, so the result does not depend on row
    order.
    """
    rank_cols = ["dpd", "overdue_amt", "paid_amt", "balance", "Customer_ID", "due_amt", "loan_amt",
                 "mob"]
    rest = [c for c in SILVER_LOANS.fieldNames()
            if c not in rank_cols and c not in ("loan_id", "snapshot_date")]
    best = (silver_loans.where(F.col("loan_id").isNotNull())
            .groupBy("loan_id", "snapshot_date")
            .agg(F.max(F.struct(*rank_cols, *rest)).alias("_best")))
    return best.select(*[F.col(c) if c in ("loan_id", "snapshot_date") else F.col(f"_best.{c}")
                         for c in SILVER_LOANS.fieldNames()])


def loan_applications(silver_loans: DataFrame) -> DataFrame:
    """One row per loan application (month on book 0) and month, with each
    booking term the largest among repeated rows."""
    return (silver_loans.where((F.col("mob") == 0) & F.col("loan_id").isNotNull())
            .groupBy("loan_id", "snapshot_date")
            .agg(F.max("Customer_ID").alias("Customer_ID"),
                 F.max("loan_start_date").alias("loan_start_date"),
                 F.max("tenure").alias("tenure"),
                 F.max("loan_amt").alias("loan_amt")))


def ever_delinquent_label(silver_loans: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Per loan that reached month ``mob``: 1 if any month on book from 1 to
    ``mob`` was at least ``dpd`` days past due, else 0."""
    in_window = F.col("mob").between(1, mob)
    agg = (silver_loans.where(F.col("loan_id").isNotNull() & F.col("mob").between(1, mob))
           .groupBy("loan_id")
           .agg(F.max(F.when(F.col("mob") == mob, F.col("snapshot_date"))).alias("label_date"),
                F.max(F.when(F.col("mob") == mob, F.lit(1))).alias("_reached"),
                F.max(F.when(in_window & (F.col("dpd") >= dpd), F.lit(1)).otherwise(F.lit(0)))
                .alias("label")))
    return agg.where(F.col("_reached") == 1).select(
        "loan_id", F.col("label").cast("int").alias("label"),
        F.lit(f"{dpd}dpd_ever{mob}mob").alias("label_def"), "label_date")
