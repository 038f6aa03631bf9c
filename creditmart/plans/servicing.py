"""Jobs on the course of loans, from the raw ledger: payments and what they settled,
repeated arrears, default curves, the arrears to expect, and borrowers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from creditmart.operators import outlook, servicing, sketches
from creditmart.plans.mart import Mart
from creditmart.schemas import LEDGER
from creditmart.sources.calendar import month_list
from creditmart.sources.files import (
    month_specs,
    new_lake_dir,
    read_parquet_table,
    replace_partitions,
)

SUMMARIES = StructType([StructField("summary", BinaryType()), StructField("snapshot_date", DateType())])


def payment_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which payment settled which instalment, oldest unpaid instalments first."""
    return servicing.allocate_payments(Mart(spark, source_dir).loan_months)


def repeat_delinquencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans that were late, caught up and fell late again within a year."""
    return servicing.repeat_delinquencies(Mart(spark, source_dir).loan_months)


def time_to_default_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans still free of default at each month on book, by applicants' age."""
    mart = Mart(spark, source_dir)
    ages = outlook.applicant_ages(mart.loan_applications, mart.silver_attributes)
    return outlook.default_free_curves(mart.loan_months, ages)


def arrears_forecast(spark: SparkSession, source_dir: str, month: str = "2025-01-01") -> DataFrame:
    """Balance by days-past-due bucket over the twelve months after ``month``."""
    return outlook.arrears_forecast(Mart(spark, source_dir).loan_months, month)


def write_borrower_summaries(spark: SparkSession, source_dir: str, path: str,
                             first: str = LEDGER.first_month, last: str = LEDGER.last_month) -> None:
    """Store one summary of the borrowers of each ledger month from ``first`` to
    ``last``; summaries of other months stay as they are."""
    rows = sketches.monthly_summaries(Mart(spark, source_dir).landed(LEDGER.name, first, last))
    replace_partitions(rows, path, ["snapshot_date"], month_specs(month_list(first, last)))


def approx_distinct_customers_by_range(spark: SparkSession, source_dir: str,
                                       lake_dir: str | None = None) -> DataFrame:
    """Estimated distinct borrowers of every range of ledger months, answered from
    stored monthly summaries without reading the ledger again."""
    path = f"{lake_dir or new_lake_dir(spark, 'summaries')}/summaries/borrowers"
    write_borrower_summaries(spark, source_dir, path)
    return sketches.distinct_by_range(read_parquet_table(spark, path, SUMMARIES),
                                      LEDGER.first_month, LEDGER.last_month)
