"""Physical plans stay JVM-side and shuffle-aware: no Python evaluation, no
cartesian or nested-loop joins, month reads prune partitions, and the
top-n report limits each month before its shuffle."""

from __future__ import annotations

import pytest

from creditmart.plans import reports
from creditmart.plans.layers import Lake, build_tables
from creditmart.plans.mart import Mart

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "silver_loans", "application_clickstream", "feature_store", "model_dataset", "loan_months"])
def test_core_plans_have_no_python_or_cartesian(spark, sf_small, name):
    mart = Mart(spark, sf_small)
    df = getattr(mart, name)
    plan = _plan(df)
    assert not any(f in plan for f in FORBIDDEN), plan


@pytest.mark.parametrize("job", [
    reports.portfolio_monthly_summary, reports.roll_rate_matrix,
    reports.customer_exposure_by_month, reports.population_stability_index,
    reports.duplicate_key_report, reports.clickstream_history_join])
def test_report_plans_have_no_python_or_cartesian(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(f in plan for f in FORBIDDEN), plan


def test_silver_typing_is_one_narrow_stage(spark, sf_small):
    plan = _plan(Mart(spark, sf_small).silver_loans)
    # The only exchange allowed spreads a small scan over all task slots.
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges), plan


def test_loan_months_are_dealt_out_before_they_are_sorted(spark, sf_small):
    dealt_out = _plan(Mart(spark, sf_small).loan_months).rpartition("Exchange")[2]
    assert "Scan parquet" in dealt_out and "Sort" not in dealt_out


def test_month_reads_prune_partitions(spark, sf_small, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    build_tables(spark, sf_small, lake, ["silver_loans"])
    df = lake.read_months("silver_loans", "2024-06-01", "2024-06-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan


def test_top_customers_limit_per_month_before_shuffle(spark, sf_small):
    plan = _plan(reports.top_customers_by_exposure(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_keys_of_names_are_never_broadcast(spark):
    from creditmart.operators.identity import similar_names
    from creditmart.sources.files import materialize
    nodes = materialize(spark.createDataFrame(
        [(1, "job Nurse", "annalee", True), (2, "job Nurse", "annabee", True)],
        "node bigint, block string, name string, open boolean"))
    pairs = similar_names(nodes)
    assert "SortMergeJoin [key" in _plan(pairs)
    assert {(row.a, row.b) for row in pairs.collect()} == {(1, 2), (2, 1)}


def test_materialize_reads_back_the_same_rows(spark):
    from creditmart.sources.files import materialize
    df = spark.range(50).selectExpr("id", "id * 2 AS twice")
    copy = materialize(df)
    assert "InMemoryFileIndex" in copy._jdf.queryExecution().executedPlan().toString()
    assert sorted(copy.collect()) == sorted(df.collect())
