"""Approximate statistics stay within their promised error of exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from creditmart.plans import reports
from creditmart.plans.mart import Mart
from creditmart.schemas import PROFILED_FEATURES


def test_distinct_estimates_within_five_percent(spark, sf_medium):
    est = reports.approx_distinct_customers_by_month(spark, sf_medium)
    mart = Mart(spark, sf_medium)
    exact = (mart.landed("loan_ledger").withColumn("source", F.lit("loan_ledger"))
             .unionByName(mart.landed("clickstream_features").select(
                 "Customer_ID", "snapshot_date").withColumn("source", F.lit("clickstream_features")),
                 allowMissingColumns=True)
             .groupBy("source", "snapshot_date")
             .agg(F.count_distinct("Customer_ID").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in est.join(exact, ["source", "snapshot_date"]).collect():
        assert abs(r.customers_estimate - r.exact) <= 0.05 * r.exact
        assert r.exact_rows == r.n


def _rank_ok(values, got, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(rk - target) <= 0.01 * n + 1e-9 for rk in ranks) or (
        values[max(0, math.floor(target - 0.01 * n) - 1)] <= got
        <= values[min(n - 1, math.ceil(target + 0.01 * n) - 1)])


def test_feature_quantiles_are_actual_values_near_exact_rank(spark, sf_medium):
    out = reports.approx_feature_quantiles(spark, sf_medium).where(
        F.col("column_name").isin("Annual_Income", "fe_3", "Age"))
    feats = Mart(spark, sf_medium).feature_store
    for r in out.collect():
        col = F.col(r.column_name)
        vals = sorted(float(x[0]) for x in feats.where(
            F.col("feature_snapshot_date") == r.feature_snapshot_date)
            .where(col.isNotNull() & ~F.isnan(col)).select(col).collect())
        assert r.n == len(vals)
        for q, got in ((0.01, r.p01), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert got in vals
            assert _rank_ok(vals, got, q)


def test_dpd_percentiles(spark, sf_medium):
    out = reports.approx_dpd_percentiles(spark, sf_medium)
    silver = Mart(spark, sf_medium).silver_loans.where(F.col("dpd") > 0)
    for r in out.collect()[:6]:
        vals = sorted(x.dpd for x in silver.where(F.col("snapshot_date") == r.snapshot_date)
                      .select("dpd").collect())
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q)


def test_profiled_feature_list():
    assert len(PROFILED_FEATURES) == 39
