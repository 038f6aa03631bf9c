"""Stops in the middle of a change, and lakes with longer calendars."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditmart.plans import operations
from creditmart.plans.layers import TABLE_ORDER, Lake, build_tables
from creditmart.sources.files import is_complete
from creditmart.sources.raw import read_raw


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_refresh_stopped_between_two_tables_is_completed(spark, odd_dir, sf_small, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path / "lake"))
    build_tables(spark, odd_dir, lake, run_id="first")
    write = Lake.write

    def stop_at_labels(self, table, *args, **kwargs):
        if table == "label_store":
            raise RuntimeError("stopped")
        return write(self, table, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(Lake, "write", stop_at_labels)
        with pytest.raises(RuntimeError, match="stopped"):
            operations.refresh_month(spark, sf_small, lake, "2024-06-01")
    assert not any(is_complete(spark, lake.path(t)) for t in TABLE_ORDER)
    operations.monthly_refresh(spark, sf_small, "2024-06-01", lake.root)
    whole = Lake(spark, str(tmp_path / "whole"))
    build_tables(spark, sf_small, whole)
    assert all(same(lake.read(t), whole.read(t)) for t in ("silver_loans", "label_store", "model_dataset"))
    assert all(is_complete(spark, lake.path(t)) for t in TABLE_ORDER)


def test_erasing_keeps_applications_of_later_months(spark, odd_dir, tmp_path):
    """A loan applied for in the month after the usual calendar."""
    folder = tmp_path / "extracts"
    for name in ("customer_attributes", "customer_financials", "clickstream_features"):
        read_raw(spark, odd_dir, name).write.parquet(str(folder / f"{name}.parquet"))
    ledger = read_raw(spark, odd_dir, "loan_ledger")
    late = ledger.where("snapshot_date = '2025-01-01' AND installment_num = '0'").withColumns(
        {"snapshot_date": F.lit("2025-02-01"), "loan_id": F.concat(F.lit("later "), "loan_id")})
    ledger.unionByName(late).write.parquet(str(folder / "loan_ledger.parquet"))
    lake = Lake(spark, str(tmp_path / "lake"))
    build_tables(spark, str(folder), lake, run_id="first")
    operations.extend(spark, str(folder), lake, {"applications": "2025-02-01"})
    later = Lake(spark, lake.root).read("feature_store").where("feature_snapshot_date = '2025-02-01'")
    before = later.count()
    assert before
    operations.erase_inactive_customers(spark, str(folder), lake.root, "2023-01-01")
    assert Lake(spark, lake.root).read("feature_store").where(
        "feature_snapshot_date = '2025-02-01'").count() == before
