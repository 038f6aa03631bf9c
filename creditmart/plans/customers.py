"""Jobs on customers across months and identifiers, from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmart.operators import identity, profiles
from creditmart.plans.mart import Mart


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer identifier with the person it belongs to."""
    return identity.identity_groups(Mart(spark, source_dir).silver_attributes)


def customer_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profiles with the months from and to which they were valid."""
    mart = Mart(spark, source_dir)
    return profiles.profile_intervals(mart.silver_attributes, mart.silver_financials)
