"""Jobs on repayment and click behaviour, from the raw extracts.

Tables are written as Parquet, one partition per month, into ``lake_dir`` (or a
fresh folder under the shared scratch root) and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import behaviour
from creditmart.plans.layers import Lake, build_tables
from creditmart.plans.mart import Mart
from creditmart.schemas import FEATURE_FIRST_MONTH, FEATURE_LAST_MONTH, LEDGER
from creditmart.sources.calendar import month_list, to_date
from creditmart.sources.files import (
    month_specs,
    new_lake_dir,
    read_parquet_table,
    replace_partitions,
)


def _stored(df: DataFrame, lake_dir: str | None, name: str, first: str, last: str) -> DataFrame:
    path = f"{lake_dir or new_lake_dir(df.sparkSession, name)}/gold/{name}"
    replace_partitions(df, path, ["snapshot_date"], month_specs(month_list(first, last)))
    return read_parquet_table(df.sparkSession, path, df.schema)


def behaviour_training_table(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                             last_month: str = "2025-05-01") -> DataFrame:
    """Early-warning training rows: running loan months, repayment so far, and
    whether default follows. ``last_month`` leaves six ledger months to see it in."""
    rows = behaviour.early_warning_rows(Mart(spark, source_dir).loan_months, last_month)
    return _stored(rows.select(
        "loan_id", "snapshot_date", "Customer_ID", "mob", "dpd", "balance_ratio", "paid_ratio_3m",
        "arrears_months_6m", "worst_dpd_before", "label"),
        lake_dir, "behaviour_training", LEDGER.first_month, last_month)


def clickstream_window_features(spark: SparkSession, source_dir: str,
                                lake_dir: str | None = None) -> DataFrame:
    """Clickstream of the six months up to each application, summarised."""
    mart = Mart(spark, source_dir)
    return _stored(behaviour.activity_before(mart.applications, mart.silver_clickstream),
                   lake_dir, "clickstream_windows", FEATURE_FIRST_MONTH, FEATURE_LAST_MONTH)


def repayment_history_features(spark: SparkSession, source_dir: str,
                               lake_dir: str | None = None) -> DataFrame:
    """How the applicant's other loans had been repaid by each application month."""
    mart = Mart(spark, source_dir)
    applied = mart.loan_applications.where(F.col("snapshot_date").between(
        F.lit(to_date(FEATURE_FIRST_MONTH)), F.lit(to_date(FEATURE_LAST_MONTH))))
    return _stored(behaviour.repayment_history(applied, mart.loan_months),
                   lake_dir, "repayment_history", FEATURE_FIRST_MONTH, FEATURE_LAST_MONTH)


def loan_loss_provisions(spark: SparkSession, source_dir: str,
                         month: str = "2025-01-01") -> DataFrame:
    """Expected loss of every loan on the book in a month, from past defaults."""
    return behaviour.provisions(Mart(spark, source_dir).loan_months, month)


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan months whose arrears or balance don't follow from the month before."""
    return behaviour.unexplained_changes(Mart(spark, source_dir).loan_months)


def training_table_from_extracts(spark: SparkSession, source_dir: str,
                                 lake_dir: str | None = None) -> DataFrame:
    """The training table, built through every layer from the files of the one below."""
    lake = Lake(spark, lake_dir) if lake_dir else Lake.fresh(spark, "training")
    build_tables(spark, source_dir, lake)
    return lake.read("model_dataset")
