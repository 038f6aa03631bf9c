"""Erasing customers whose lending ended before a date."""

from __future__ import annotations

from creditmart.operators import cleaning, features, loans, temporal
from creditmart.plans.layers import Lake, build_tables
from creditmart.plans.operations import erase_inactive_customers, landing_rejects


def name(customer: str | None) -> str | None:
    return customer if customer is None else customer.strip(" ").upper()


def test_erased_customers_leave_every_layer(spark, odd_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    build_tables(spark, odd_dir, lake, run_id="first")
    landing_rejects(spark, odd_dir, lake.root)
    ledger = lake.read("bronze_loans").collect()
    last: dict[str, str] = {}
    for row in ledger:
        if row.Customer_ID is not None:
            last[name(row.Customer_ID)] = max(last.get(name(row.Customer_ID), ""), str(row.snapshot_date))
    gone = {customer for customer, month in last.items() if month < "2024-06-01"}
    of_gone = {r.loan_id for r in ledger if name(r.Customer_ID) in gone}
    rest = [r for r in ledger if name(r.Customer_ID) not in gone
            and not (r.Customer_ID is None and r.loan_id is not None and r.loan_id in of_gone)]
    assert gone

    counts = {r.table_name: r for r in erase_inactive_customers(spark, odd_dir, lake.root).collect()}
    assert len(counts) == 12
    assert (counts["bronze_loans"].rows_before, counts["bronze_loans"].rows_after) == (
        len(ledger), len(rest))
    assert sorted(map(str, lake.read("bronze_loans").collect())) == sorted(map(str, rest))
    for table in ("bronze_attributes", "bronze_financials", "bronze_clickstream", "feature_store"):
        assert not gone & {name(r.Customer_ID) for r in lake.read(table).select("Customer_ID").collect()}
    for source in ("loan_ledger", "customer_attributes"):
        rejected = spark.read.parquet(f"{lake.root}/quarantine/{source}").select("Customer_ID").collect()
        assert not gone & {name(r.Customer_ID) for r in rejected}

    silver = cleaning.type_loans(lake.read("bronze_loans"))
    rows = features.application_features(
        temporal.applications(silver), cleaning.type_clickstream(lake.read("bronze_clickstream")),
        cleaning.type_attributes(lake.read("bronze_attributes")),
        cleaning.type_financials(lake.read("bronze_financials")))
    expected = features.join_labels(rows, loans.label_loans(silver))
    stored = lake.read("model_dataset")
    expected = expected.select(*stored.columns)
    assert expected.exceptAll(stored).isEmpty() and stored.exceptAll(expected).isEmpty()
