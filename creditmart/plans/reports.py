"""Reporting, audit and monitoring jobs over the credit mart.

Each job takes a session and the folder of raw extracts and returns a
DataFrame. They compose the in-memory :class:`~creditmart.plans.mart.Mart`,
so Catalyst plans each report from the raw scan with only the columns it
needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.operators import drift, loans, profiles, quality, reports, sketches, temporal
from creditmart.plans.mart import Mart
from creditmart.schemas import (
    CLICK_FEATURES,
    FEATURE_FIRST_MONTH,
    FEATURE_COLUMNS,
    FEATURE_STORE,
    PROFILED_FEATURES,
    PSI_FEATURES,
    SOURCES,
    label_definition_name,
)
from creditmart.sources.calendar import month_spine, to_date
from creditmart.sources.files import materialize

# Definitions stored side by side in the multi-definition label store.
STORE_DEFINITIONS = [(30, 6), (60, 6), (30, 3), (90, 12)]
# Candidate definitions compared by the label grid: thresholds x months on book.
GRID_THRESHOLDS = [1, 30, 60, 90]
GRID_MOBS = [3, 6, 10]

_FLOAT_FEATURES = {f.name for f in FEATURE_STORE.fields if f.dataType.typeName() == "float"}


# --- loans and labels ---------------------------------------------------------

def loan_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """One resolved row per loan and month."""
    return Mart(spark, source_dir).loan_months


def loan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loan application once with its booking terms."""
    return Mart(spark, source_dir).loan_applications.select(
        "loan_id", "snapshot_date", "Customer_ID", "loan_start_date", "tenure", "loan_amt")


def label_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """A repeatable first page of the label store."""
    labels = Mart(spark, source_dir).label_store()
    order = [F.asc_nulls_first(c) for c in ("snapshot_date", "loan_id", "Customer_ID", "label")]
    return labels.orderBy(*order).limit(n)


def ever_delinquent_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans ever 30+ days past due in months on book 1 to 6."""
    return loans.ever_delinquent_label(Mart(spark, source_dir).silver_loans)


def label_definition_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled rows and positives for each candidate default definition."""
    silver = Mart(spark, source_dir).silver_loans
    grid = [(d, m) for d in GRID_THRESHOLDS for m in GRID_MOBS]
    labels = loans.label_definitions(silver, grid)
    defs = spark.createDataFrame([(d, m, label_definition_name(d, m)) for d, m in grid],
                                 "def_dpd int, def_mob int, label_def string")
    return reports.label_definition_grid(labels, defs)


# --- portfolio ----------------------------------------------------------------

def vintage_default_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans 30+ days past due per origination month and month on book."""
    return reports.vintage_default_curve(Mart(spark, source_dir).loan_months)


def delinquency_bucket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, balances and arrears per month and days-past-due bucket."""
    return reports.delinquency_bucket_summary(Mart(spark, source_dir).loan_months)


def roll_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-month moves between days-past-due buckets."""
    return reports.roll_rate_matrix(Mart(spark, source_dir).loan_months)


def portfolio_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly portfolio totals."""
    return reports.portfolio_monthly_summary(Mart(spark, source_dir).loan_months)


def loan_performance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One performance record per loan."""
    return reports.loan_performance_summary(Mart(spark, source_dir).loan_months)


def monthly_new_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """New loans, customers, principal and tenure per application month."""
    return reports.monthly_new_applications(Mart(spark, source_dir).loan_applications)


def customer_exposure_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and month: loans, balance, arrears and worst dpd."""
    return reports.customer_exposure_by_month(Mart(spark, source_dir).loan_months)


def top_customers_by_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the largest balance per month."""
    exposure = reports.customer_exposure_by_month(Mart(spark, source_dir).loan_months)
    return reports.top_customers_by_exposure(exposure, 10)


def collections_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans newly 30+ days past due each month, with balance and arrears."""
    return reports.collections_queue(Mart(spark, source_dir).loan_months)


def cure_rate_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans reaching 30+ dpd that are current again within three
    months, per origination month."""
    return reports.cure_rate_by_vintage(Mart(spark, source_dir).loan_months)


def early_closure_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans closed before the end of their tenure, per origination month."""
    return reports.early_closure_by_vintage(Mart(spark, source_dir).loan_months)


def default_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate of the training table by simple applicant segments."""
    return reports.default_rate_by_segment(Mart(spark, source_dir).model_dataset)


# --- landing and data quality -------------------------------------------------

def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows per source and calendar month, empty months as zero."""
    mart = Mart(spark, source_dir)
    parts = []
    for name, source in SOURCES.items():
        counts = mart.landed(name).groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("row_count"))
        spine = month_spine(spark, source.first_month, source.last_month)
        parts.append(spine.join(counts, "snapshot_date", "left").select(
            F.lit(name).alias("source"), "snapshot_date",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys on two or more landed rows, per source and month."""
    mart = Mart(spark, source_dir)
    parts = [reports.duplicate_keys(mart.landed(name), name, list(source.key),
                                    list(source.columns))
             for name, source in SOURCES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose landed history skips months."""
    return reports.loan_month_gaps(Mart(spark, source_dir).landed("loan_ledger"))


def customer_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer identifiers differing from another only by case or spaces."""
    mart = Mart(spark, source_dir)
    return reports.customer_key_variants({name: mart.raw(name) for name in SOURCES})


def financials_cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per financial column and month, how many values cleaning nulled or floored."""
    return quality.financials_cleaning_report(Mart(spark, source_dir).landed("customer_financials"))


def clickstream_monthly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profile of each clickstream measure."""
    return reports.column_stats(Mart(spark, source_dir).silver_clickstream, "snapshot_date",
                                CLICK_FEATURES)


# --- features -----------------------------------------------------------------

def feature_missingness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of feature rows with each feature NULL or NaN, per month."""
    return reports.missingness(Mart(spark, source_dir).feature_store, "feature_snapshot_date",
                               FEATURE_COLUMNS, sorted(_FLOAT_FEATURES))


def applications_without_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications lacking attributes, financials or clickstream."""
    mart = Mart(spark, source_dir)
    return reports.applications_without_features(
        mart.application_clickstream, mart.silver_attributes, mart.silver_financials)


def features_without_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature-store loans that never get a month-6 label."""
    mart = Mart(spark, source_dir)
    return reports.features_without_label(mart.feature_store, mart.label_store(),
                                          mart.silver_loans)


def point_in_time_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leakage and identity checks over the gold tables."""
    mart = Mart(spark, source_dir)
    return quality.point_in_time_audit(mart.feature_store, mart.model_dataset,
                                       mart.label_store())


def clickstream_match_staleness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How old the matched clickstream row of each application is."""
    return reports.clickstream_match_staleness(Mart(spark, source_dir).application_clickstream)


def clickstream_history_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every application with every earlier clickstream row of its customer."""
    mart = Mart(spark, source_dir)
    return temporal.clickstream_history_join(mart.applications, mart.silver_clickstream)


def latest_clickstream_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's newest clickstream row."""
    return profiles.latest_clickstream(Mart(spark, source_dir).silver_clickstream)


def customer_profile_asof(spark: SparkSession, source_dir: str,
                          as_of: str | dt.date = "2024-06-15") -> DataFrame:
    """Latest attributes and financials on or before a date, per customer."""
    mart = Mart(spark, source_dir)
    return profiles.customer_profile_asof(mart.silver_attributes, mart.silver_financials, as_of)


# --- monitoring ---------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per month of the ledger and the clickstream."""
    mart = Mart(spark, source_dir)
    return (sketches.approx_distinct_by_month(mart.landed("loan_ledger"), "loan_ledger")
            .unionByName(sketches.approx_distinct_by_month(
                mart.landed("clickstream_features"), "clickstream_features")))


def approx_feature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of each feature per month."""
    return sketches.approx_quantiles(
        Mart(spark, source_dir).feature_store, "feature_snapshot_date", PROFILED_FEATURES,
        [0.01, 0.25, 0.5, 0.75, 0.99], ["p01", "p25", "p50", "p75", "p99"],
        sorted(_FLOAT_FEATURES))


def approx_dpd_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and tail dpd among delinquent rows per month."""
    return sketches.approx_dpd_percentiles(Mart(spark, source_dir).silver_loans)


def population_stability_index(spark: SparkSession, source_dir: str,
                               base_month: str = FEATURE_FIRST_MONTH) -> DataFrame:
    """Monthly drift of each feature against the first feature month."""
    feats = materialize(Mart(spark, source_dir).feature_store)
    values = drift.unpivot_values(feats, ["feature_snapshot_date"], PSI_FEATURES)
    return drift.population_stability(values, "feature_snapshot_date", to_date(base_month))


def feature_information_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features ranked by information value against the month-6 label."""
    model = materialize(Mart(spark, source_dir).model_dataset)
    values = drift.unpivot_values(model, ["label"], PROFILED_FEATURES, keep_missing=True)
    return drift.information_value(values)



