"""Streaming jobs end with exactly the batch results, whatever order the
extract files arrive in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditmart.plans import core_sql, reports_sql, servicing_sql
from creditmart.schemas import SOURCES as SOURCE_COLUMNS
from creditmart.sources.raw import read_raw
from creditmart.streaming import jobs
from tests.compare import assert_same_rows

CASES = [
    ("stream_bronze_landing", core_sql.BRONZE_LOANS_SQL),
    ("stream_silver_loans", core_sql.SILVER_LOANS_SQL),
    ("stream_label_store", core_sql.LABEL_STORE_SQL),
    ("stream_latest_clickstream", reports_sql.LATEST_CLICKSTREAM_PER_CUSTOMER_SQL),
    ("stream_portfolio_summary", reports_sql.PORTFOLIO_MONTHLY_SUMMARY_SQL),
    ("stream_application_clickstream", core_sql.APPLICATION_CLICKSTREAM_SQL),
    ("stream_feature_store", core_sql.FEATURE_STORE_SQL),
    ("stream_loan_status", reports_sql.LOAN_STATUS_SQL),
    ("stream_missed_month_alerts", servicing_sql.MISSED_MONTH_ALERTS_SQL),
]


@pytest.fixture(scope="module")
def arrivals(spark, sf_small, tmp_path_factory):
    """The extracts split into four files per table by a hash of each row, so
    every micro-batch mixes months and later batches bring late rows for
    months already processed."""
    folder = tmp_path_factory.mktemp("arrivals")
    for name in ("loan_ledger", "customer_attributes", "customer_financials",
                 "clickstream_features"):
        raw = read_raw(spark, sf_small, name)
        part = F.abs(F.xxhash64(*raw.columns)) % 4
        for i in range(4):
            (raw.where(part == i).coalesce(1).write
             .parquet(str(folder / f"{name}-{i}.parquet")))
    return str(folder)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, sf_small, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name,sql", [CASES[i] for i in (3, 4, 6, 7, 8)],
                         ids=[CASES[i][0] for i in (3, 4, 6, 7, 8)])
def test_stream_order_independent(spark, sf_small, arrivals, name, sql, monkeypatch):
    original = jobs.raw_stream
    monkeypatch.setattr(jobs, "raw_stream",
                        lambda s, d, n, m=None: original(s, d, n, max_files_per_trigger=1))
    assert_same_rows(getattr(jobs, name)(spark, arrivals), sql, sf_small)


def test_restart_resumes_without_repeats(spark, sf_small, tmp_path):
    lake = str(tmp_path / "lake")
    first = jobs.stream_silver_loans(spark, sf_small, lake).count()
    again = jobs.stream_silver_loans(spark, sf_small, lake).count()
    assert first == again


def test_late_month_withdraws_its_alert(spark, tmp_path):
    """A loan of three months, whose second arrives last."""
    folder, lake = tmp_path / "arrivals", str(tmp_path / "lake")
    columns = SOURCE_COLUMNS["loan_ledger"].columns

    def arrive(name, *months):
        rows = [{**dict.fromkeys(columns), "loan_id": loan, "Customer_ID": "C", "tenure": "6",
                 "installment_num": str(m), "balance": "10", "snapshot_date": f"2024-0{m + 1}-01"}
                for loan, m in months]
        spark.createDataFrame([[r[c] for c in columns] for r in rows], ", ".join(
            f"{c} string" for c in columns)).write.parquet(str(folder / f"loan_ledger-{name}.parquet"))
        found = jobs.stream_missed_month_alerts(spark, str(folder), lake).collect()
        return sorted((r.loan_id, r.missed_month.month) for r in found)

    assert arrive(0, ("a", 0), ("b", 0)) == []
    assert arrive(1, ("a", 2)) == [("a", 2), ("b", 2)]
    assert arrive(2, ("a", 1)) == [("b", 2)]
    assert arrive(3, ("b", 1), ("a", 3)) == [("b", 3)]


SOURCES = ["loan_ledger", "clickstream_features", "customer_attributes", "customer_financials"]


@pytest.mark.parametrize("first", SOURCES)
def test_sources_arrive_one_after_the_other(spark, sf_small, tmp_path, first):
    """Each source in turn comes first, and the stream restarts for each arrival."""
    folder, lake = tmp_path / "arrivals", str(tmp_path / "lake")
    folder.mkdir()
    for name in [first, *[s for s in SOURCES if s != first]]:
        (folder / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
        found = jobs.stream_feature_store(spark, str(folder), lake)
    assert_same_rows(found, core_sql.FEATURE_STORE_SQL, sf_small)


def test_batch_leaves_other_customers_alone(spark, sf_small, tmp_path):
    folder, lake = tmp_path / "arrivals", str(tmp_path / "lake")
    clicks = read_raw(spark, sf_small, "clickstream_features")
    one = clicks.where("Customer_ID LIKE 'CUS_%'").agg(F.min("Customer_ID")).first()[0]
    read_raw(spark, sf_small, "loan_ledger").write.parquet(str(folder / "loan_ledger.parquet"))
    mine = F.col("Customer_ID").eqNullSafe(one)
    clicks.where(~mine).write.parquet(str(folder / "clickstream_features-0.parquet"))
    jobs.stream_application_clickstream(spark, str(folder), lake)
    clicks.where(mine).write.parquet(str(folder / "clickstream_features-1.parquet"))
    found = jobs.stream_application_clickstream(spark, str(folder), lake)
    assert_same_rows(found, core_sql.APPLICATION_CLICKSTREAM_SQL, sf_small)
    written = spark.read.parquet(f"{lake}/current/application_clickstream/era=0/batch_id=1")
    assert {row[0] for row in written.select("Customer_ID").collect()} <= {one}


def test_rows_are_dealt_out_by_month_before_they_are_written(spark):
    rows = spark.range(1000).selectExpr("id", "date'2024-01-01' + cast(id % 2 AS int) AS snapshot_date")
    plan = jobs._by_month(rows)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(snapshot_date" in plan
