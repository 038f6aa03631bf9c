"""Jobs over a lake that already holds tables, over clean and over CSV extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditmart.operators.reports import early_closure_by_vintage
from creditmart.plans import layers, operations
from creditmart.plans.layers import Lake
from creditmart.plans.mart import Mart
from creditmart.schemas import SOURCES

MONTHS = [dt.date(2023, m, 1) for m in (3, 4, 5)]


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("merge", [operations.upsert_customer_dimension,
                                   operations.upsert_loan_status])
def test_months_merged_in_separate_calls_equal_one_call(spark, odd_dir, tmp_path, merge):
    whole = merge(spark, odd_dir, Lake(spark, str(tmp_path / "one")), MONTHS)
    parts = Lake(spark, str(tmp_path / "many"))
    sizes = [merge(spark, odd_dir, parts, [month]).count() for month in MONTHS]
    assert sizes == sorted(sizes)
    same(merge(spark, odd_dir, parts, MONTHS[-1:]), whole)


def test_a_second_backfill_that_stops_is_finished_by_a_restart(spark, sf_small, odd_dir, tmp_path,
                                                             monkeypatch):
    tables = ["silver_attributes", "silver_clickstream"]
    monkeypatch.setattr(operations, "TABLE_ORDER", tables)
    lake = Lake(spark, str(tmp_path / "lake"))
    operations.backfill(spark, sf_small, lake, tables)
    write = Lake.write

    def stop(self, table, *args, **more):
        if table == tables[1]:
            raise KeyboardInterrupt
        return write(self, table, *args, **more)

    monkeypatch.setattr(layers.Lake, "write", stop)
    with pytest.raises(KeyboardInterrupt):
        operations.backfill(spark, odd_dir, lake, tables)
    monkeypatch.setattr(layers.Lake, "write", write)
    operations.resume_backfill(spark, odd_dir, lake)
    fresh = Mart(spark, odd_dir)
    for table in tables:
        same(lake.read(table), getattr(fresh, table).select(*lake.read(table).columns))


def test_a_clean_extract_has_no_rejects(spark, sf_small, tmp_path):
    mart = Mart(spark, sf_small)
    for name in SOURCES:
        rejected = mart.rejected(name).select(*SOURCES[name].columns)
        mart.raw(name).exceptAll(rejected).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert operations.landing_rejects(spark, str(tmp_path)).isEmpty()


def test_a_definition_without_matches_replaces_its_table(spark, sf_small, tmp_path):
    lake = str(tmp_path / "lake")
    assert not operations.model_dataset_for_definition(spark, sf_small, "30dpd_6mob", lake).isEmpty()
    empty = str(tmp_path / "empty")
    for name in SOURCES:
        Mart(spark, sf_small).raw(name).limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert operations.model_dataset_for_definition(spark, empty, "30dpd_6mob", lake).isEmpty()


def test_csv_extracts_give_the_same_rows(spark, odd_dir, tmp_path):
    raw = Mart(spark, odd_dir).raw("customer_attributes").withColumn(
        "Occupation", F.when(F.col("Occupation").contains("_"), F.lit("")).otherwise(
            F.col("Occupation")))
    options = {"header": "true", "quote": '"', "escape": '"', "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    raw.write.options(**options).csv(str(tmp_path / "customer_attributes.csv"))
    same(Mart(spark, str(tmp_path)).raw("customer_attributes"), raw)


def test_only_loans_that_stop_early_count_as_prepaid(spark):
    # Made-up loans of 10 instalments, booked in the same month.
    start, rows = dt.date(2025, 1, 1), []
    for loan, last in (("stops", 5), ("runs", 10), ("open", 9)):
        begin = start if loan != "open" else dt.date(2025, 2, 1)
        for mob in range(last + 1):
            month = begin.month - 1 + mob
            rows.append((loan, start, dt.date(2025 + month // 12, month % 12 + 1, 1), mob, 10, 50.0))
    months = spark.createDataFrame(rows, "loan_id string, loan_start_date date, snapshot_date date, "
                                         "mob int, tenure int, balance float")
    got = early_closure_by_vintage(months, last_month="2025-11-01").collect()
    assert [(r.loans, r.early_closed) for r in got] == [(3, 1)]
