"""Gold feature store and training table.

Features are dated at the application month and labels at month on book 6;
only ``loan_id`` links them. Identity fields (Name, SSN), Occupation and
loan outcomes are kept out by an explicit allow-list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditmart.functions.measures import positive_flag, safe_ratio
from creditmart.operators.temporal import attach, clickstream_matches
from creditmart.schemas import CUSTOMER_FEATURES, FEATURE_STORE_COLUMNS

KEYS = ["Customer_ID", "snapshot_date"]
ATTRIBUTE_FEATURES = ["Age"]
FINANCIAL_FEATURES = [c for c in CUSTOMER_FEATURES if c != "Age"]


def customer_columns(silver_attributes: DataFrame, silver_financials: DataFrame) -> DataFrame:
    """The published columns of both customer tables, by customer and month."""
    attrs = silver_attributes.select(*KEYS, *ATTRIBUTE_FEATURES)
    fins = silver_financials.select(*KEYS, *FINANCIAL_FEATURES)
    return attrs.join(fins, KEYS, "full")


def application_features(apps: DataFrame, silver_clickstream: DataFrame,
                         silver_attributes: DataFrame, silver_financials: DataFrame) -> DataFrame:
    """Feature rows for each application, from the silver tables.

    Everything known of a customer and month is put together first, with one row
    for each month a customer applied in. Applications then take part in a single
    join, which adaptive execution can split where one customer has very many.
    """
    customer = customer_columns(silver_attributes, silver_financials)
    known = clickstream_matches(apps, silver_clickstream).join(customer, KEYS, "left")
    return publish(attach(apps, known, KEYS))


def assemble_features(app_clickstream: DataFrame, silver_attributes: DataFrame,
                      silver_financials: DataFrame) -> DataFrame:
    """Feature rows for each application that already has its clickstream.

    Attributes and financials must match the application's customer and month
    exactly; there is no earlier-month fallback, every matching combination
    gives a row and a miss gives NULLs. The joins only carry the columns the
    feature store publishes.
    """
    return publish(attach(app_clickstream, customer_columns(silver_attributes, silver_financials),
                          KEYS))


def publish(joined: DataFrame) -> DataFrame:
    """Feature store columns, with the derived ones."""
    derived = {
        "debt_to_income_ratio": safe_ratio("Outstanding_Debt", "Annual_Income"),
        "emi_to_income_ratio": safe_ratio("Total_EMI_per_month", "Monthly_Inhand_Salary"),
        "monthly_balance_ratio": safe_ratio("Monthly_Balance", "Monthly_Inhand_Salary"),
        "delayed_payment_flag": positive_flag("Num_of_Delayed_Payment"),
    }
    out = (joined.withColumnRenamed("snapshot_date", "feature_snapshot_date")
           .withColumns(derived))
    return out.select(*FEATURE_STORE_COLUMNS)


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: every feature row paired with every label row of the
    same loan (inner join); only the label itself is carried over."""
    lab = labels.select("loan_id", "label")
    return features.join(lab, "loan_id", "inner").select(*FEATURE_STORE_COLUMNS, "label")

