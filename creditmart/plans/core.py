"""The twelve layered tables as runnable jobs.

Each job takes a session and the folder of raw extracts, builds its table
over the whole calendar into a lake folder (``lake_dir``, or a fresh folder
under the shared scratch root) and returns the table as read back from the
written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmart.plans.layers import build_one


def bronze_loans(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land the ledger as CSV text per month (35 months), typing only the date."""
    return build_one(spark, source_dir, "bronze_loans", lake_dir)


def bronze_attributes(spark: SparkSession, source_dir: str,
                      lake_dir: str | None = None) -> DataFrame:
    """Land customer attributes as CSV text per month (25 months)."""
    return build_one(spark, source_dir, "bronze_attributes", lake_dir)


def bronze_financials(spark: SparkSession, source_dir: str,
                      lake_dir: str | None = None) -> DataFrame:
    """Land customer financials as CSV text per month (25 months)."""
    return build_one(spark, source_dir, "bronze_financials", lake_dir)


def bronze_clickstream(spark: SparkSession, source_dir: str,
                       lake_dir: str | None = None) -> DataFrame:
    """Land the clickstream as CSV text per month (24 months)."""
    return build_one(spark, source_dir, "bronze_clickstream", lake_dir)


def silver_loans(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Typed ledger with months on book, missed instalments and days past due."""
    return build_one(spark, source_dir, "silver_loans", lake_dir)


def silver_attributes(spark: SparkSession, source_dir: str,
                      lake_dir: str | None = None) -> DataFrame:
    """Typed attributes with repaired Age and Occupation."""
    return build_one(spark, source_dir, "silver_attributes", lake_dir)


def silver_financials(spark: SparkSession, source_dir: str,
                      lake_dir: str | None = None) -> DataFrame:
    """Typed, repaired financials with the credit history length in months."""
    return build_one(spark, source_dir, "silver_financials", lake_dir)


def silver_clickstream(spark: SparkSession, source_dir: str,
                       lake_dir: str | None = None) -> DataFrame:
    """Typed clickstream: twenty 32-bit float measures."""
    return build_one(spark, source_dir, "silver_clickstream", lake_dir)


def application_clickstream(spark: SparkSession, source_dir: str,
                            lake_dir: str | None = None) -> DataFrame:
    """Each application with its latest clickstream row on or before it."""
    return build_one(spark, source_dir, "application_clickstream", lake_dir)


def label_store(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Month-6 default labels (at least 30 days past due)."""
    return build_one(spark, source_dir, "label_store", lake_dir)


def feature_store(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Features known at each application month."""
    return build_one(spark, source_dir, "feature_store", lake_dir)


def model_dataset(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The training table: every feature row joined to its loan's label."""
    return build_one(spark, source_dir, "model_dataset", lake_dir)
