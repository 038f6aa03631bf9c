"""Silver layer: type landed text and repair dirty values.

Each operator is one projection of Spark built-ins over landed rows, so a
whole history of months is typed in a single narrow stage with no shuffle.
Repeated rows are kept; deduplication is a separate, explicit operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.functions import measures as M
from creditmart.functions import parsing as P
from creditmart.schemas import (
    CLICK_FEATURES,
    FINANCIAL_COLUMNS,
    FINANCIAL_FLOORED,
    FINANCIAL_NUMERIC_TYPES,
    FINANCIAL_SIGNED,
    FINANCIAL_UNKNOWN_TOKENS,
    SILVER_ATTRIBUTES,
    SILVER_CLICKSTREAM,
    SILVER_FINANCIALS,
    SILVER_LOANS,
)

LEDGER_INT = ("tenure", "installment_num")
LEDGER_FLOAT = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")


def type_loans(landed: DataFrame) -> DataFrame:
    """Typed ledger with months on book, instalments missed, first missed
    date and days past due.

    Order of rules: type the text; count missed instalments from the typed
    amounts; replace NULL and NaN amounts and counts with 0; then derive
    ``mob``, ``first_missed_date`` and ``dpd`` from the filled values.
    """
    typed = landed.select(
        F.col("loan_id"), F.col("Customer_ID"),
        P.parse_date("loan_start_date", "yyyy-MM-dd").alias("loan_start_date"),
        *[P.lenient_int(c).alias(c) for c in LEDGER_INT],
        *[P.lenient_float(c).alias(c) for c in LEDGER_FLOAT],
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
    )
    missed = typed.withColumn(
        "installments_missed", M.installments_missed("overdue_amt", "due_amt"))
    filled = missed.withColumns(
        {**{c: P.zero_if_missing(c, "int") for c in LEDGER_INT},
         **{c: P.zero_if_missing(c, "float") for c in LEDGER_FLOAT}})
    derived = (filled
               .withColumn("mob", F.col("installment_num"))
               .withColumn("first_missed_date",
                           M.first_missed_date("snapshot_date", "installments_missed")))
    derived = derived.withColumn(
        "dpd", M.days_past_due("snapshot_date", "first_missed_date", "overdue_amt"))
    return derived.select(*[F.col(f.name).cast(f.dataType) for f in SILVER_LOANS.fields])


def type_attributes(landed: DataFrame) -> DataFrame:
    """Typed attributes: ``Age`` without underscores, read as an integer and
    kept only in 1..120; ``Occupation`` trimmed, placeholder underscores
    become NULL. ``Name`` and ``SSN`` pass through untouched."""
    age = P.null_outside_range(P.lenient_int(P.strip_underscores("Age")), 1, 120)
    out = landed.select(
        F.col("Customer_ID"), F.col("Name"), age.alias("Age"), F.col("SSN"),
        P.null_placeholder_pattern("Occupation").alias("Occupation"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SILVER_ATTRIBUTES.fields])


def clean_financial_value(c: str):
    """The cleaned, typed value of one numeric financial column."""
    text = P.clean_numeric_text(c)
    kind = FINANCIAL_NUMERIC_TYPES[c]
    value = P.lenient_int(text) if kind == "int" else P.lenient_float(text)
    if c in FINANCIAL_FLOORED:
        return P.floor_at_zero(value)
    if c in FINANCIAL_SIGNED:
        return value
    return P.null_negatives(value)


def type_financials(landed: DataFrame) -> DataFrame:
    """Typed financials: numeric text cleaned and read, negatives handled per
    column, unknown category tokens nulled, and the credit history length
    converted to months."""
    exprs = []
    for c in FINANCIAL_COLUMNS:
        if c in FINANCIAL_NUMERIC_TYPES:
            exprs.append(clean_financial_value(c).alias(c))
        elif c in FINANCIAL_UNKNOWN_TOKENS:
            exprs.append(P.null_placeholder_token(c, FINANCIAL_UNKNOWN_TOKENS[c]).alias(c))
        elif c == "snapshot_date":
            exprs.append(F.col(c).cast("date").alias(c))
        else:
            exprs.append(F.col(c))
    exprs.append(P.parse_duration_months("Credit_History_Age").alias("Credit_History_Age_Months"))
    out = landed.select(*exprs)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SILVER_FINANCIALS.fields])


def type_clickstream(landed: DataFrame) -> DataFrame:
    """Typed clickstream: the twenty measures as 32-bit floats, nothing else."""
    out = landed.select(
        F.col("Customer_ID"), F.col("snapshot_date").cast("date").alias("snapshot_date"),
        *[P.lenient_float(c).alias(c) for c in CLICK_FEATURES],
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SILVER_CLICKSTREAM.fields])
