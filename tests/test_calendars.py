"""Longer calendars: an extended lake equals one built with them from the start."""

from __future__ import annotations

import os

from creditmart.plans.layers import TABLE_ORDER, Lake, build_tables
from creditmart.plans.operations import extend, extend_calendars
from creditmart.sources.files import COMMIT_MARKER

LATER = {"loan_ledger": "2026-01-01", "clickstream_features": "2025-03-01"}


def files(lake: Lake, table: str) -> set[str]:
    """Files of rows; the marker of completeness is written anew with each change."""
    return {os.path.join(folder, name) for folder, _, names in os.walk(lake.path(table).removeprefix(
        "file:")) for name in names if name.startswith("part-") and COMMIT_MARKER not in folder}


def test_extended_lake_equals_full_build(spark, odd_dir, tmp_path):
    lake = Lake(spark, str(tmp_path / "grown"))
    build_tables(spark, odd_dir, lake, run_id="first")
    before = {table: files(lake, table) for table in TABLE_ORDER}
    changed = extend_calendars(spark, odd_dir, lake.root).collect()
    assert ("silver_clickstream", "2025-01-01") in {(r.table_name, str(r.snapshot_date)) for r in changed}

    grown, whole = Lake(spark, lake.root, LATER), Lake(spark, str(tmp_path / "whole"), LATER)
    build_tables(spark, odd_dir, whole)
    for table in TABLE_ORDER:
        a, b = grown.read(table), whole.read(table)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table
        touched = {str(r.snapshot_date) for r in changed if r.table_name == table}
        gone = before[table] - files(lake, table)
        assert all(any(f"={month}/" in name for month in touched) or table == "model_dataset"
                   for name in gone), table
    assert extend(spark, odd_dir, grown, LATER).isEmpty()
