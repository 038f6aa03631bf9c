"""Backfills, refreshes, restarts, partition replacement, quarantine and
upserts: results match the reference SQL and the operational laws hold."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditmart.plans import core, core_sql, operations, reports_sql
from creditmart.plans.layers import TABLE_ORDER, Lake, build_tables
from creditmart.sources.raw import read_raw
from tests.compare import assert_same_rows, duckdb_rows


def _lake(spark, name):
    return Lake(spark, tempfile.mkdtemp(prefix=f"lake-{name}-"))


def test_backfill_counts_match_reference(spark, sf_small):
    lake = _lake(spark, "backfill")
    df = operations.backfill_all_layers(spark, sf_small, lake.root)
    assert_same_rows(df, reports_sql.BACKFILL_ALL_LAYERS_SQL, sf_small)
    # Every layer as written equals its reference SQL too.
    for table, sql in [("bronze_financials", core_sql.BRONZE_FINANCIALS_SQL),
                       ("silver_loans", core_sql.SILVER_LOANS_SQL),
                       ("feature_store", core_sql.FEATURE_STORE_SQL),
                       ("model_dataset", core_sql.MODEL_DATASET_SQL)]:
        assert_same_rows(lake.read(table), sql, sf_small)
    # A restart of a finished backfill finds every table complete.
    again = operations.resume_backfill(spark, sf_small, lake)
    assert_same_rows(again, reports_sql.BACKFILL_ALL_LAYERS_SQL, sf_small)


def test_monthly_refresh_matches_backfill_month(spark, sf_small):
    df = operations.monthly_refresh(spark, sf_small, "2024-06-01", _lake(spark, "refresh").root)
    assert_same_rows(df, reports_sql.MONTHLY_REFRESH_SQL, sf_small)


def test_range_equals_month_by_month(spark, sf_small):
    whole, monthly = _lake(spark, "range"), _lake(spark, "months")
    tables = ["silver_loans", "silver_clickstream", "application_clickstream", "label_store"]
    build_tables(spark, sf_small, whole, tables, first="2024-01-01", last="2024-03-01")
    build_tables(spark, sf_small, monthly, ["silver_clickstream"], last="2023-12-01")
    for m in ("2024-01-01", "2024-02-01", "2024-03-01"):
        build_tables(spark, sf_small, monthly, tables, first=m, last=m,
                     clickstream_from_lake=True)
    for t in tables:
        a = whole.read_months(t, "2024-01-01", "2024-03-01")
        b = monthly.read_months(t, "2024-01-01", "2024-03-01")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


def _files(path):
    out = {}
    for root, _dirs, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, path)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_replace_month_touches_only_that_month(spark, sf_small, tmp_path):
    month = "2024-06-01"
    # An older copy of the ledger, made up for the test: the month's rows restated.
    older = str(tmp_path / "older")
    raw = read_raw(spark, sf_small, "loan_ledger")
    restated = F.coalesce(F.col("snapshot_date") == month, F.lit(False))
    raw.withColumn("paid_amt", F.when(restated, F.lit("1")).otherwise(F.col("paid_amt"))) \
        .write.parquet(f"{older}/loan_ledger.parquet")
    lake = _lake(spark, "replace")
    build_tables(spark, older, lake, ["silver_loans", "label_store"])
    before = {t: _files(lake.path(t).removeprefix("file:")) for t in ("silver_loans", "label_store")}
    out = operations.replace_month(spark, sf_small, lake, month)
    assert_same_rows(out, reports_sql.REPLACED_MONTH_SQL, sf_small)
    first = sorted(map(tuple, out.collect()), key=str)
    for t, files in before.items():
        after = _files(lake.path(t).removeprefix("file:"))
        kept = {k: v for k, v in files.items() if month not in k and "_committed" not in k}
        assert all(after.get(k) == v for k, v in kept.items()), t
    # Running it again changes nothing.
    again = operations.replace_month(spark, sf_small, lake, month)
    assert sorted(map(tuple, again.collect()), key=str) == first


def test_resume_completes_interrupted_backfill(spark, sf_small):
    lake = _lake(spark, "resume")
    build_tables(spark, sf_small, lake, TABLE_ORDER[:3], run_id="first")
    build_tables(spark, sf_small, lake, ["bronze_clickstream"], last="2023-06-01")
    df = operations.resume_backfill(spark, sf_small, lake)
    assert_same_rows(df, reports_sql.BACKFILL_ALL_LAYERS_SQL, sf_small)
    assert_same_rows(lake.read("bronze_clickstream"), core_sql.BRONZE_CLICKSTREAM_SQL, sf_small)


def test_landing_rejects_and_conservation(spark, odd_dir):
    df = operations.landing_rejects(spark, odd_dir)
    assert_same_rows(df, reports_sql.LANDING_REJECTS_SQL, odd_dir)
    rejected = {r.source: 0 for r in df.collect()}
    for r in df.collect():
        rejected[r.source] += r.rejected_rows
    for name, sql in [("loan_ledger", core_sql.BRONZE_LOANS_SQL),
                      ("clickstream_features", core_sql.BRONZE_CLICKSTREAM_SQL)]:
        landed = len(duckdb_rows(sql, odd_dir)[1])
        total = read_raw(spark, odd_dir, name).count()
        assert landed + rejected[name] == total


def test_csv_round_trip_is_exact(spark, odd_dir):
    df = operations.bronze_csv_round_trip(spark, odd_dir)
    assert_same_rows(df, reports_sql.BRONZE_CSV_ROUND_TRIP_SQL, odd_dir)


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    from creditmart.sources.files import CSV_OPTIONS, read_csv_table, replace_partitions
    from creditmart.schemas import ATTRIBUTES, landed_schema
    import datetime as dt
    # Made-up names with commas, quotes, spaces, non-ASCII letters, empty text and a line break.
    names = ['Ann, "Jr"', "  padded  ", "Zoë Åsa", "", None, 'a"b', "line\nbreak", "\\back"]
    rows = [(f"C{i}", n, "30", "1", "x", dt.date(2024, 3, 1)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, landed_schema(ATTRIBUTES))
    path = str(tmp_path / "csv")
    replace_partitions(df, path, ["snapshot_date"], fmt="csv", options=CSV_OPTIONS)
    back = read_csv_table(spark, path, landed_schema(ATTRIBUTES))
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_empty_month_replaces_old_partition(spark, sf_small, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    build_tables(spark, sf_small, lake, ["silver_loans"], first="2024-06-01", last="2024-06-01")
    assert lake.read("silver_loans").count() > 0
    empty = lake.read("silver_loans").limit(0)
    lake.write("silver_loans", empty, "2024-06-01", "2024-06-01")
    assert lake.read("silver_loans").count() == 0


def test_label_definitions_match_reference(spark, sf_small):
    df = operations.label_store_by_definition(spark, sf_small)
    assert_same_rows(df, reports_sql.LABEL_STORE_BY_DEFINITION_SQL, sf_small)
    base = df.where(F.col("label_def") == "30dpd_6mob")
    assert_same_rows(base, core_sql.LABEL_STORE_SQL, sf_small)


@pytest.mark.parametrize("label_def,sql", [
    ("60dpd_6mob", reports_sql.MODEL_DATASET_FOR_DEFINITION_SQL),
    ("30dpd_6mob", core_sql.MODEL_DATASET_SQL)])
def test_model_dataset_for_definition(spark, sf_small, label_def, sql):
    df = operations.model_dataset_for_definition(spark, sf_small, label_def)
    assert_same_rows(df, sql, sf_small)


def test_customer_dimension_upsert(spark, sf_small):
    lake = _lake(spark, "customers")
    df = operations.upsert_customer_dimension(spark, sf_small, lake)
    assert_same_rows(df, reports_sql.CUSTOMER_DIMENSION_SQL, sf_small)


def test_loan_status_upsert_is_order_independent(spark, sf_small):
    from creditmart.sources.calendar import month_list
    months = month_list("2023-01-01", "2025-11-01")
    forward = operations.upsert_loan_status(spark, sf_small, _lake(spark, "fwd"), months)
    shuffled = months[1::2] + months[::2] + months[:3]
    other = operations.upsert_loan_status(spark, sf_small, _lake(spark, "mix"), shuffled)
    assert_same_rows(forward, reports_sql.LOAN_STATUS_SQL, sf_small)
    assert_same_rows(other, reports_sql.LOAN_STATUS_SQL, sf_small)


def test_core_job_writes_requested_lake(spark, sf_small, tmp_path):
    df = core.label_store(spark, sf_small, str(tmp_path / "lake"))
    assert (tmp_path / "lake" / "gold" / "label_store").exists()
    assert_same_rows(df, core_sql.LABEL_STORE_SQL, sf_small)
