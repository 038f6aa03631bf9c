"""How much a lake writes and shuffles, and how its versions are compared."""

from __future__ import annotations

import datetime as dt
from creditmart.plans.layers import Lake, build_tables

MAY, JUNE, JULY = (dt.date(2024, m, 1) for m in (5, 6, 7))
SCHEMA = "snapshot_date date, a string, b string, amount double"


def test_landed_text_is_compressed_and_typed_tables_keep_its_months(spark, odd_dir, tmp_path):
    lake, grouped = Lake(spark, str(tmp_path)), {}

    def write(table, df, first=None, last=None, **options):
        grouped[table] = options["grouped"]
        return lake.write(table, df, first, last, **options)

    build_tables(spark, odd_dir, lake, ["bronze_attributes", "silver_attributes", "silver_financials"],
                 write=write)
    assert grouped == {"bronze_attributes": False, "silver_attributes": True, "silver_financials": False}
    files = list((tmp_path / "bronze" / "customer_attributes").glob("*/part-*"))
    assert files and all(f.name.endswith(".csv.gz") for f in files)
