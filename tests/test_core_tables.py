"""The twelve layered tables agree with their reference SQL."""

from __future__ import annotations

import pytest

from creditmart.plans import core, core_sql
from tests.compare import assert_same_rows

CASES = [
    ("bronze_loans", core_sql.BRONZE_LOANS_SQL),
    ("bronze_attributes", core_sql.BRONZE_ATTRIBUTES_SQL),
    ("bronze_financials", core_sql.BRONZE_FINANCIALS_SQL),
    ("bronze_clickstream", core_sql.BRONZE_CLICKSTREAM_SQL),
    ("silver_loans", core_sql.SILVER_LOANS_SQL),
    ("silver_attributes", core_sql.SILVER_ATTRIBUTES_SQL),
    ("silver_financials", core_sql.SILVER_FINANCIALS_SQL),
    ("silver_clickstream", core_sql.SILVER_CLICKSTREAM_SQL),
    ("application_clickstream", core_sql.APPLICATION_CLICKSTREAM_SQL),
    ("label_store", core_sql.LABEL_STORE_SQL),
    ("feature_store", core_sql.FEATURE_STORE_SQL),
    ("model_dataset", core_sql.MODEL_DATASET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_table_matches_reference(spark, odd_dir, name, sql):
    df = getattr(core, name)(spark, odd_dir)
    assert assert_same_rows(df, sql, odd_dir) > 0
